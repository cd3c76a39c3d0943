"""DataFrame transformations. They do not handle storage paths or publish outputs."""

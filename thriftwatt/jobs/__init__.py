"""Jobs with side effects: loading files, publishing views, maintaining stored tables and exporting data."""

"""Exception types and argument validation helpers."""


class SettingError(ValueError):
    """A setting or an argument is missing, blank or unknown."""


class SourceError(OSError):
    """An input location cannot be read."""


class ExportError(RuntimeError):
    """A database export failed; the target table is unchanged."""


class ConvergenceError(RuntimeError):
    """An iterative fit stopped before confirming convergence to the requested tolerance."""


def require_text(value: str | None, description: str) -> str:
    """Return `value`, or fail with a message that names `what` if it is missing or blank."""
    if value is None or not value.strip():
        raise SettingError(f"{description} is missing or blank")
    return value


def require_positive(**parameters: float) -> None:
    """Raise a `SettingError` naming the first parameter that is not greater than zero."""
    for name, value in parameters.items():
        if not value > 0:
            raise SettingError(f"{name} must be above zero, not {value}")

"""Exception types raised by the library."""


class MatrixError(Exception):
    """Base class for errors raised when a job cannot run with the given inputs or options."""


class InputError(MatrixError):
    """An input is missing, is unreadable or contains no usable data."""


class DependentColumnsError(InputError):
    """The columns of a matrix are linearly dependent, so it has no unique QR factorisation."""


class ShapeError(MatrixError):
    """A dimension is undeclared, or two dimensions do not match."""


class OutputExistsError(MatrixError):
    """The output path already exists and overwriting was not requested."""


class TooLargeError(MatrixError):
    """Data that every task must hold in memory exceeds its configured limit."""


class ConvergenceError(MatrixError):
    """An iterative solver hit its iteration limit before converging to the requested tolerance."""

"""Exception types that callers are expected to handle separately."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class MissingDataError(RuntimeError):
    """Raised when a job has no usable source or a required table has not been written yet."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge within its iteration limit."""


# Exceptions that invalid or missing data can raise. Runs that continue on error catch only these.
JOB_FAILURES = (MissingDataError, PySparkException, Py4JJavaError)

"""Helpers to avoid rebuilding and re-evaluating column expressions."""

import functools
from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize the expression returned by ``build``, keyed by SparkContext and arguments.

    Each expression node requires several JVM calls, which adds up to seconds for the
    parsing rules. Expressions are immutable, so all jobs in an application can share them.
    """

    @functools.cache
    def build_cached(_context: SparkContext, *args, **kwargs) -> Column:
        return build(*args, **kwargs)

    @functools.wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        return build_cached(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates a subexpression at each use inside array lambdas and ``when`` branches.
    """
    return F.transform(F.array(value), body)[0]

"""The number inside a category name, used to sort the marts.

``cat-007`` gives digits ``'007'`` and number 7, ``c12b5`` gives ``'12'`` and 12,
``misc`` gives NULL. Only ASCII digits count; digits of other scripts do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_digits(category) -> Column:
    """First run of ASCII digits in the name, or NULL when there is none."""
    c = F.col(category) if isinstance(category, str) else category
    return F.regexp_substr(c, F.lit("[0-9]+"))


def category_number(category) -> Column:
    """Those digits as a ``bigint``; NULL when absent or beyond 64 bits."""
    return category_digits(category).try_cast("bigint")

"""Reading payload text (``lineitems``, ``properties``, ``context``).

Payloads arrive as JSON or as Python-literal text quoted with single quotes.
Spark's JSON reader, with single quotes allowed, gives the required reading:

* an array gives its elements, a lone object one item, ``{}`` an all-null item,
  ``[]`` no item and a ``null`` element an all-null item;
* unreadable text (``nan``, ``None``, ``True``, truncated text, ``null``) gives
  NULL, so exploding it yields nothing;
* keys match exactly, other keys are ignored, a missing key is NULL;
* a string field takes a JSON number as its text (``7`` gives ``'7'``);
* an integer field is NULL unless the token is an integer within 32 bits
  (``'2'``, ``2.0`` and ``3000000000`` give NULL).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_READ_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def payload_items(text, item_schema: StructType) -> Column:
    """Parse payload text into ``array<item_schema>``; NULL when unreadable."""
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, ArrayType(item_schema), _READ_OPTIONS)


# Quoted text, a truth value given to a key, a word, or what lies between.
_TOKENS = r"""(?s)'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|:\s*(?:[Tt]rue|[Ff]alse)\b|\w+|[^\w'":]+|."""


def python_words_as_json(text) -> Column:
    """Payload text with Python's ``None``, ``True`` and ``False`` outside quotes as JSON has them.

    A truth value given to a key becomes null: no field of a payload holds one, and a text
    field would take it as its text.
    """
    c = F.col(text) if isinstance(text, str) else text

    def as_json(token: Column) -> Column:
        return (F.when(token.rlike(r"^:\s*\w"), ":null").when(token == "None", "null")
                .when(token == "True", "true").when(token == "False", "false").otherwise(token))

    return F.array_join(F.transform(F.regexp_extract_all(c, F.lit(_TOKENS), F.lit(0)), as_json), "")

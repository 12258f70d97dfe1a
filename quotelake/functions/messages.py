"""Message bodies: JSON text, encoded once or twice, to typed columns and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_json(value, schema: StructType | str) -> Column:
    """Decode a message value that holds a JSON object, or a JSON string whose text is that object.

    ``get_json_object(v, '$')`` unwraps one level of string encoding and passes an object
    through, so both encodings reach ``from_json``. Undecodable text, and text with anything behind
    the JSON value, gives NULL.
    """
    kind = ArrayType(DataType.fromDDL(schema) if isinstance(schema, str) else schema)
    # Parsers for single values ignore what follows, so each text is read as the only element of a list.
    alone = F.json_array_length(_listed(_col(value))) == 1
    parsed = F.from_json(_listed(F.when(alone, F.get_json_object(_col(value), "$"))), kind)
    return F.transform(F.array(parsed), lambda p: F.when(F.size(p) == 1, p[0]))[0]


def _listed(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def encode_json(struct_col, twice: bool = False) -> Column:
    """Encode a struct as JSON text; ``twice=True`` wraps that text in a JSON string."""
    once = F.to_json(_col(struct_col))
    if not twice:
        return once
    # to_json of a one-element array holds the escaped string between the brackets.
    return F.regexp_extract(F.to_json(F.array(once)), r"^\[(.*)\]$", 1)

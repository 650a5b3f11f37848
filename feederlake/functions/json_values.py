"""Expressions over JSON feed values held as Spark variants.

Feed attributes arrive as `map<string, variant>`, which keeps names that
differ only in case apart and tells the number 0 from the text "0". A JSON
null is a variant holding null, not a SQL NULL; an absent name is SQL NULL.

Each attribute is decoded once (`with_kinds`) into two plain columns: its
JSON kind ('string', 'number', 'boolean', 'null', 'object', 'array', or
NULL when absent) and its scalar text (the string itself, or the number or
boolean as written). Every rule after that is a string expression, which
keeps the generated code of a feed projection small enough to compile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant scalar type names that are JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"

# ISO-8601 instants accepted from feeds: date, 'T' or space, time, optional
# fraction, then 'Z' or a numeric offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)$"

# Decimal integer text accepted for counts.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

KIND = "__k"


def json_kind_of_type(t: Column) -> Column:
    """JSON kind from a variant type name (`schema_of_variant`)."""
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t == "STRING", "string")
            .when(t.rlike(_NUMBER_TYPES), "number")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .otherwise("string"))


def kind_and_text(v: Column) -> tuple[Column, Column]:
    """(kind, text) of one variant value; both NULL when the value is absent."""
    return json_kind_of_type(F.schema_of_variant(v)), F.try_variant_get(v, "$", "string")


def with_kinds(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Decode each variant value into `<name>` (text) and `<name>__k` (kind) columns."""
    staged = df.select("*", *[c.alias(f"_{n}_v") for n, c in values.items()])
    cols = []
    for n in values:
        k, s = kind_and_text(F.col(f"_{n}_v"))
        cols += [s.alias(n), k.alias(n + KIND)]
    return staged.select(*[c for c in df.columns], *cols)


def ks(name: str) -> tuple[Column, Column]:
    """(kind, text) columns of a decoded attribute."""
    return F.col(name + KIND), F.col(name)


def is_json_null(k: Column) -> Column:
    """True for an absent value or a JSON null."""
    return k.isNull() | (k == "null")


def truthy(k: Column, s: Column) -> Column:
    """Truthiness as a Python `or` chain sees it.

    Falsy: absent, JSON null, the empty string, numeric zero and false. The
    text "0" is truthy.
    """
    return (F.when(k.isNull() | (k == "null"), F.lit(False))
            .when(k == "string", s != "")
            .when(k == "number", F.coalesce(s.try_cast("double") != 0.0, F.lit(True)))
            .when(k == "boolean", s == "true")
            .otherwise(F.lit(True)))


def first_of(names: list[str]) -> tuple[Column, Column]:
    """`a or b or c` over decoded attributes: the first truthy value, else the last one's.

    Returns the chosen (kind, text) pair.
    """
    idx = F.lit(len(names) - 1)
    for i in range(len(names) - 2, -1, -1):
        idx = F.when(truthy(*ks(names[i])), F.lit(i)).otherwise(idx)
    k, s = ks(names[-1])
    for i in range(len(names) - 1):
        ki, si = ks(names[i])
        k = F.when(idx == i, ki).otherwise(k)
        s = F.when(idx == i, si).otherwise(s)
    return k, s


def id_text(k: Column, s: Column) -> Column:
    """Text of an id: strings unchanged, numbers as integer text, JSON null as NULL."""
    return (F.when(is_json_null(k), F.lit(None).cast("string"))
            .when(k == "number", s.try_cast("decimal(38,0)").cast("string"))
            .otherwise(s))


def plain_text(k: Column, s: Column) -> Column:
    """A value as text; JSON null as NULL."""
    return F.when(is_json_null(k), F.lit(None).cast("string")).otherwise(s)


def count_value(k: Column, s: Column) -> Column:
    """A count: numbers rounded half away from zero, integer text parsed; else NULL."""
    return (F.when(k == "number", F.round(s.try_cast("decimal(38,6)"), 0).try_cast("int"))
            .when((k == "string") & s.rlike(INTEGER_TEXT), s.try_cast("int")))


def timestamp_value(k: Column, s: Column) -> Column:
    """An instant from ISO-8601 text with a zone, or from epoch milliseconds."""
    return (F.when((k == "string") & s.rlike(ISO_INSTANT), F.try_to_timestamp(s))
            .when(k == "number", F.timestamp_micros((s.try_cast("decimal(38,3)") * 1000).try_cast("bigint"))))


def json_type(v: Column) -> Column:
    """JSON kind of a present variant value."""
    return F.when(v.isNotNull(), json_kind_of_type(F.schema_of_variant(v)))

"""Surrogate keys.

Every surrogate key is a hash of its natural key. Fact tables can therefore compute their keys
without joining to a dimension, and keys are deterministic across runs and namespaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.schemas import (
    COORDINATE_COLUMNS,
    CATEGORY_NAME_COLUMNS,
    TIMESTAMP_COLUMNS,
)

NULL_TOKEN = "_null_"

CATEGORY_KEY = {"category_id": "string", "name_lengths": "string"}


def category_key() -> list[Column]:
    """Build the two :data:`CATEGORY_KEY` columns from the four raw category names.

    ``category_id`` is the MD5 of the names joined by ``-``, which any tool can reproduce. Names
    can contain the separator, though, so ``a-b, c`` and ``a, b-c`` collide. ``name_lengths``
    disambiguates them, so joins and upserts use both columns as a composite key.
    """
    names_sql = ", ".join(
        f"coalesce({col_name}, '{NULL_TOKEN}')" for col_name in CATEGORY_NAME_COLUMNS
    )
    lengths_sql = ", ".join(
        f"coalesce(octet_length({col_name}), -1)" for col_name in CATEGORY_NAME_COLUMNS
    )
    return [
        F.expr(f"md5(concat_ws('-', {names_sql})) as category_id"),
        F.expr(f"concat_ws(',', {lengths_sql}) as name_lengths"),
    ]


def checksum(*expressions: str) -> Column:
    """Hash SQL expressions to 64 bits. Unlike plain ``xxhash64``, null positions affect the hash."""
    return F.expr(_hash(expressions, seed=0))


def digest(*expressions: str) -> Column:
    """Hash SQL expressions to 128 bits, enough to shuffle and compare in place of the values.

    Values are hashed in their native representation. Casting them to strings first would cost more
    than the hashing, and double formatting differs between Java versions.
    """
    return F.expr(
        f"struct({_hash(expressions, 1)} as high, {_hash(expressions, 2)} as low)"
    )


def fingerprint(*expressions: str) -> Column:
    """Return an MD5 of the :func:`digest` as 32 lowercase hex digits, for use as a surrogate key."""
    return F.expr(
        f"md5(concat_ws('-', {_hash(expressions, 1)}, {_hash(expressions, 2)}))"
    )


def date_id() -> Column:
    """Return the surrogate key for a request's open, close and update timestamps."""
    return fingerprint(*TIMESTAMP_COLUMNS).alias("date_id")


def geography_id() -> Column:
    """Return the surrogate key for a request's four coordinates; -0.0 hashes as 0.0."""
    return fingerprint(*COORDINATE_COLUMNS).alias("geography_id")


def _hash(expressions: tuple[str, ...], seed: int) -> str:
    return f"xxhash64({seed}, {', '.join(f'isnull({expr}), {expr}' for expr in expressions)})"

"""Equivalence class keys and the short codes published for them."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dosekin.functions.reuse import built_once

# Base 32 without the letters i, l, o and u, which are easily misread.
CODE_ALPHABET = "0123456789abcdefghjkmnpqrstvwxyz"
CODE_LENGTH = 7
DIGEST_BYTES = 5

# Presentations whose handling differs enough to require separate equivalence classes.
DISTINCT_CONTAINERS = ("AMPULE", "SYRINGE")
DISTINCT_DOSAGE_FORMS = ("Auto-Injector",)

# Placeholder for a null drug or route in a key. Changing it would change published codes.
MISSING_PART = "nan"


@built_once
def equivalence_key(*columns: str) -> Column:
    """Concatenate :func:`key_parts` into the key shared by interchangeable packages; null if strength is null.

    Supplier, package count and units are deliberately excluded.
    """
    return F.concat(*key_parts(*columns).values())


def key_parts(
    drug: str,
    route: str,
    strength_key: str,
    container: str,
    dosage_form: str,
    distinct_brand: str,
) -> dict[str, Column]:
    """Return the key components in order. Components that do not apply are empty strings."""
    return {
        "drug": F.coalesce(drug, F.lit(MISSING_PART)),
        "route": F.coalesce(route, F.lit(MISSING_PART)),
        "strength": F.col(strength_key),
        "container": F.when(
            F.col(container).isin(*DISTINCT_CONTAINERS), F.col(container)
        ).otherwise(""),
        "injector": F.when(
            F.col(dosage_form).isin(*DISTINCT_DOSAGE_FORMS), F.col(dosage_form)
        ).otherwise(""),
        "brand": F.coalesce(distinct_brand, F.lit("")),
    }


def equivalence_code(key: str) -> Column:
    """Return the first base-32 digits of the key's SHAKE-256 digest, without leading zeros."""

    # Spark has no built-in SHAKE. Nested functions are pickled by value, so executors don't need dosekin installed.
    @F.arrow_udf("string")
    def shake_256(keys: pa.Array) -> pa.Array:
        digests = [
            (
                None
                if key_bytes is None
                else hashlib.shake_256(key_bytes).hexdigest(DIGEST_BYTES)
            )
            for key_bytes in keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ]
        return pa.array(digests, pa.string())

    digits = F.substring(F.conv(shake_256(key), 16, 32), 1, CODE_LENGTH)
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", CODE_ALPHABET)


def is_valid_code(code: Column) -> Column:
    return code.rlike(rf"\A[{CODE_ALPHABET}]{{1,{CODE_LENGTH}}}\z")

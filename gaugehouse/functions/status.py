"""Expressions for decoding ``status_code``, the 32-bit status that a server attaches to every sample."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNCERTAIN_BIT = 1 << 30
_BAD_BIT = 1 << 31

# Standard status names, keyed by bits 16 to 31 of the code. The low bits are flags and do not affect the name.
STATUS_NAMES = {
    0x0030: "GoodClamped",
    0x0096: "GoodLocalOverride",
    0x4090: "UncertainLastUsableValue",
    0x4093: "UncertainSensorNotAccurate",
    0x8005: "BadCommunicationError",
    0x800A: "BadTimeout",
    0x8034: "BadNodeIdUnknown",
    0x808C: "BadSensorFailure",
}


def is_good() -> Column:
    """Check for Good severity, which includes many non-zero codes. A null status returns false, not null."""
    return F.col("status_code").bitwiseAND(_BAD_BIT | _UNCERTAIN_BIT).eqNullSafe(0)


def severity() -> Column:
    """Return ``Good``, ``Uncertain`` or ``Bad``, or null if the status is null."""
    code = F.col("status_code")
    return (
        F.when(code.bitwiseAND(_BAD_BIT) != 0, "Bad")
        .when(code.bitwiseAND(_UNCERTAIN_BIT) != 0, "Uncertain")
        .when(code.isNotNull(), "Good")
    )


def status_name(names: Mapping[int, str] = STATUS_NAMES) -> Column:
    """Look up the status name, falling back to the severity for codes not in ``names``."""
    code = F.shiftright("status_code", 16).bitwiseAND(0xFFFF).cast("int")
    name_map = F.create_map(
        *(F.lit(part) for entry in names.items() for part in entry)
    ).cast("map<int,string>")
    return F.coalesce(F.try_element_at(name_map, code), severity())

"""Build and parse node ids such as ``ns=2;s=Line1.Press.Torque``: a namespace index, an id type and an identifier."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Objects folder, where browsing starts on every server.
ROOT_NODE_ID = "i=85"

_MAX_NAMESPACE = 2**16 - 1
_MAX_NUMERIC_ID = 2**32 - 1

# Id types are i (numeric), s (string), g (GUID) and b (bytes). Identifiers may contain ';', '=' and line breaks.
_NODE_ID_PATTERN = r"(?s)\A(?:ns=([0-9]{1,5});)?(i(?==[0-9]{1,10}\z)|[sgb])=(.+)\z"


def replace_namespace(node_id: Column, ns_index: Column) -> Column:
    """Set a node id's namespace to ``ns_index``, replacing any existing prefix."""
    return F.concat(
        _namespace_prefix(ns_index), F.regexp_replace(node_id, r"\Ans=[0-9]+;", "")
    )


def build_node_id(ns_index: Column, id_type: Column, identifier: Column) -> Column:
    return F.concat(_namespace_prefix(ns_index), id_type, F.lit("="), identifier)


def parse_node_id(node_id: Column) -> Column:
    """Parse a node id into a struct of ``namespace_index``, ``id_type`` and ``identifier``, or null if malformed."""
    ns_text, id_type, identifier = (
        F.regexp_extract(node_id, _NODE_ID_PATTERN, group) for group in (1, 2, 3)
    )
    ns_index = F.coalesce(ns_text.try_cast("int"), F.lit(0))
    numeric_id = F.when(id_type == "i", identifier.try_cast("bigint"))
    parsed = F.struct(
        ns_index.alias("namespace_index"),
        id_type.alias("id_type"),
        F.coalesce(numeric_id.cast("string"), identifier).alias("identifier"),
    )
    return F.when(
        (id_type != "")
        & (ns_index <= _MAX_NAMESPACE)
        & (F.coalesce(numeric_id, F.lit(0)) <= _MAX_NUMERIC_ID),
        parsed,
    )


def _namespace_prefix(ns_index: Column) -> Column:
    return F.when(ns_index == 0, "").otherwise(
        F.concat(F.lit("ns="), ns_index.cast("string"), F.lit(";"))
    )

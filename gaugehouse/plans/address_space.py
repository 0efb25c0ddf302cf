"""Plans over the browse results: the nodes that servers expose and their hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import discovery, hierarchy
from gaugehouse.plans.context import load_resolved_references, table
from gaugehouse.schemas import SAMPLES


def resolve_node_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reference's child to its server-local node id, including those browsed by namespace URI."""
    return load_resolved_references(spark, data_dir).select(
        "server_id", "parent_id", "ordinal", "node_id"
    )


def browse_root_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's top-level equipment in browse order."""
    return discovery.get_root_children(load_resolved_references(spark, data_dir))


def discover_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variables that a collector run reads, up to 15 per server."""
    return discovery.discover_variables(load_resolved_references(spark, data_dir))


def browse_to_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's first 50 variables within three levels of its root."""
    return discovery.browse_to_depth(load_resolved_references(spark, data_dir))


def address_space_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth, parent and display path of every node reachable from its server's root."""
    return hierarchy.compute_address_space_paths(
        load_resolved_references(spark, data_dir)
    )


def reference_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of nodes whose references form a cycle, where an unbounded browse would never terminate."""
    return hierarchy.find_reference_cycles(load_resolved_references(spark, data_dir))


def subtree_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the descendant nodes and their samples for each piece of equipment, counting shared nodes once."""
    return hierarchy.count_subtree_readings(
        load_resolved_references(spark, data_dir), table(spark, data_dir, SAMPLES)
    )

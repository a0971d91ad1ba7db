import random

from rowkeep.llm import components
from rowkeep.session import from_records
from tests.llm.support import find_connected_components


def test_partition_contraction_is_independent_of_edge_order(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 20)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    rng = random.Random(1)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(120)]

    def contract_edges(ordered_edges):
        single_partition_df = from_records(
            spark, ordered_edges, components.EDGE_SCHEMA
        ).coalesce(1)
        return sorted(
            map(
                tuple,
                components.contract_within_partitions(single_partition_df).collect(),
            )
        )

    contracted = contract_edges(edges)
    assert contract_edges(edges[::-1]) == contracted
    assert find_connected_components(
        range(150), contracted
    ) == find_connected_components(range(150), edges)
    assert len({node for node, _ in contracted}) < len(
        contracted
    ), "the links should not have fitted memory at once"

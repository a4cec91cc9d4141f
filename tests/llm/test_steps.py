from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest

from contactweave.llm.steps import find_connected_components, stored, with_prefix_sums
from tests.llm.corpus import frame, reference_components


def test_prefix_sums_accumulate_across_partitions(spark):
    values = [Random(seed).randrange(100) for seed in range(500)]
    df = frame(
        spark, enumerate(values), place=pa.int64(), value=pa.int64()
    ).repartition(5)
    result_df = with_prefix_sums(df, ["place"], {"before": "value"})
    assert [row.before for row in sorted(result_df.collect())] == list(
        accumulate(values, initial=0)
    )[:-1]


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(node, node + 1) for node in range(60)]
        + [(-(2**63), 2**63 - 1)]
        + [(500, leaf) for leaf in range(400, 600)],
    ],
    ids=["none", "chain, pair and star"],
)
def test_connected_components_match_reference(spark, links):
    component_ids = dict(
        find_connected_components(
            frame(spark, links, a=pa.int64(), b=pa.int64())
        ).collect()
    )
    components = {
        node: frozenset(
            other
            for other in component_ids
            if component_ids[other] == component_ids[node]
        )
        for node in component_ids
    }
    assert components == reference_components(
        {node for edge in links for node in edge}, links
    )


def test_stored_leaves_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    assert stored(spark.range(3)).count() == 3
    assert spark.conf.getAll == original_conf

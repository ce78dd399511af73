import random

import pandas as pd

from tidemark.operators.graph import connected_components


def test_links_that_turn_round_when_computed_again_still_connect(spark):
    def either_way(batches):
        for batch in batches:
            for a in batch["id"]:
                src, dst = random.sample([2 * a, 2 * a + 1], 2)
                yield pd.DataFrame({"src": [src], "dst": [dst]})

    edges = spark.range(200).mapInPandas(either_way, "src bigint, dst bigint")
    found = connected_components(edges).collect()
    assert {(r.id, r.component_id, r.component_size) for r in found} == {(n, n - n % 2, 2) for n in range(400)}

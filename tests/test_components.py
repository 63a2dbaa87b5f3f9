"""Components of direct links against a plain search."""

import random

import pytest

from kegline.operators.graph import linked_components


def plain_components(links):
    label = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return label


CHAIN = [(k, k + 1) for k in range(60)]
STAR = [(100, k) for k in range(101, 160)]
random.seed(5)
MIXED = [(random.randrange(200, 500), random.randrange(200, 500)) for _ in range(220)]


@pytest.mark.parametrize("one_task", [0, 1000])
def test_smallest_id_of_chains_stars_and_random_links(spark, one_task):
    links = [*CHAIN, *STAR, *MIXED, (7, 7), (5, 4), (5, 4)]
    df = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    found = {r.id: r.component for r in linked_components(df, one_task).collect()}
    linked = [(a, b) for a, b in links if a != b]
    assert found == plain_components(linked)


def test_no_links(spark):
    assert linked_components(spark.createDataFrame([(1, 1)], "a long, b long")).collect() == []

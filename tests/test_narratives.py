"""Compare narrative families, networks and bursts with brute-force searches over all pairs and windows."""

from __future__ import annotations

import random

import pytest

from lurescope.operators.clusters import find_clusters
from lurescope.operators.context import build_post_facts
from lurescope.operators.families import (
    find_narrative_families,
    link_similar_narratives,
)
from lurescope.toolkit.scratch import stage
from tests.helpers import SqlEngine, at, make_df, make_posts_df, write_data_folder


@pytest.fixture(scope="module")
def tangle(spark, rules, tmp_path_factory):
    """Return post facts and a SQL engine for random narratives of varying length from a small vocabulary.

    Timestamps fall on six-hour intervals to exercise window boundaries.
    """
    rng = random.Random(5)
    vocabulary = [f"term{letter}" for letter in "abcdefghijklmnopq"]
    narratives = [rng.sample(vocabulary, rng.randint(1, 10)) for _ in range(400)]
    posts = []
    for index, terms in enumerate(narratives):
        first_slot = rng.randrange(20)
        num_slots = rng.choice([3, 13, 14, 40])
        for _ in range(rng.choice([1, 1, 1, 4, 9])):
            content = (
                {"english_keywords": ",".join(terms)}
                if index % 3 == 0
                else {"original_text": " ".join(terms)}
            )
            date = (
                at(hours=6 * (first_slot + rng.randrange(num_slots)))
                if rng.random() < 0.95
                else None
            )
            author = rng.choice([None, " ", *[f"user{rng.randrange(900)}"] * 10])
            posts.append(
                content
                | {
                    "author_hash": author,
                    "date": date,
                    "url": rng.choice(["a.example", "b.example", None]),
                }
            )
    posts_df = make_posts_df(spark, posts)
    return build_post_facts(posts_df, rules.lexicon), SqlEngine(
        write_data_folder(tmp_path_factory.mktemp("tangle"), rules, posts=posts_df)
    )


def test_large_campaign_produces_one_link_per_variant(spark):
    variants = [(f"kw:aaa|bbb|ccc|ddd|eee|fff|tag{index}",) for index in range(3000)]
    assert (
        link_similar_narratives(
            stage(make_df(spark, variants, "narrative_signature string"))
        ).count()
        == 3000
    )

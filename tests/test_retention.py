"""Tests that expired posts are purged from every stored copy and no longer affect the remaining data."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from lurescope.plans.rescoring import merge_and_rescore
from lurescope.plans.retention import expire_posts
from lurescope.sources.ledger import LEDGER
from lurescope.sources.releases import Catalog
from tests.helpers import at, command, make_posts_df, write_data_folder

RETENTION_CUTOFF = at(hours=100)


def make_narrative_posts(keywords, text, *authors_and_hours):
    base_post = {
        "english_keywords": keywords,
        "original_text": f"{text}, and it is worth telling everybody about",
    }
    return [
        base_post | {"author_hash": author, "date": at(hours=hour)}
        for author, hour in authors_and_hours
    ]


# Synthetic data. The marker "bygone" appears in every post that should expire and in no others.
POSTS = [
    *make_narrative_posts(
        "bridge, closure",
        "bygone: verify your wallet right now",
        ("bygone", 98),
        ("a", 99),
    ),
    *make_narrative_posts("ferry, strike", "bygone news of the ferry", ("bygone", 0)),
    *make_narrative_posts(
        "bygone, rally",
        "bygone: verify your wallet today",
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("d", 1),
        ("a", 1.01),
    ),
    *make_narrative_posts(
        "bridge, closure", "The bridge closes", ("b", 100), ("c", 101), ("d", 101)
    ),
    *make_narrative_posts(
        "ferry, strike",
        "The ferry stays in port",
        ("a", 120),
        ("b", 121),
        ("c", 122),
        ("e", 122),
    ),
    {"original_text": "No date on this one", "author_hash": "a"},
]
RETAINED_POSTS_FILTER = "post_id > 8"


@pytest.fixture(scope="module")
def data_dir(spark, rules, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("data"), rules, posts=make_posts_df(spark, POSTS)
    )


@pytest.fixture(scope="module")
def two_loads(spark, rules, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    for load_filter in ("post_id <= 10", "post_id BETWEEN 11 AND 15"):
        merge_and_rescore(
            make_posts_df(spark, POSTS).filter(load_filter), rules, str(store_dir)
        )
    return store_dir


@pytest.fixture
def store(two_loads, tmp_path):
    return shutil.copytree(two_loads, tmp_path / "store")


def find_files_containing(word, directory):
    def read_as_text(file):
        return (
            str(pq.read_table(file).to_pylist())
            if file.suffix == ".parquet"
            else file.read_text()
        )

    return [file for file in directory.rglob("part-*") if word in read_as_text(file)]


def test_expire_posts_rejects_directory_without_posts(spark, rules, tmp_path):
    with pytest.raises(FileNotFoundError, match="no posts"):
        expire_posts(spark, str(tmp_path), RETENTION_CUTOFF, rules)
    assert list(tmp_path.iterdir()) == []

"""Tests for resolving paths and for listing and moving files."""

from __future__ import annotations

import pytest

from tests.support.comparing import sorted_rows
from tests.support.sessions import settings
from wharfline import Site
from wharfline.model import columns
from wharfline.sources import storage


@pytest.mark.parametrize(
    ("root", "path", "uri"),
    [
        ("", "/a//b/./c", "file:/a/b/c"),
        ("", "file:///a b", "file:/a b"),
        ("/root", "/a", "file:/root/a"),
        ("s3a://bucket/lake/", "/in/a?.csv", "s3a://bucket/lake/in/a?.csv"),
        ("", "hdfs://name:8020/a", "hdfs://name:8020/a"),
    ],
)
def test_resolves_paths_to_uris(root, path, uri):
    assert storage.locate(root, path) == uri


@pytest.mark.parametrize(
    ("root", "path"),
    [("/root", "/a/../../etc"), ("", "relative"), ("", "s3a:/no/bucket")],
)
def test_rejects_invalid_paths(root, path):
    with pytest.raises(ValueError, match="The path"):
        storage.locate(root, path)


def test_paths_without_scheme_use_default_filesystem(spark):
    with settings(spark, {"fs.defaultFS": "hdfs://name:8020"}):
        site = Site(spark, "/lake")
        assert site.table("shop.items").folder == "hdfs://name:8020/lake/shop.db/items"
        assert (
            site.locate("/in/a")
            == site.locate("hdfs:///in/a")
            == "hdfs://name:8020/in/a"
        )
        assert (site.locate("file:/in/a"), site.locate("s3a://bucket/a")) == (
            "file:/in/a",
            "s3a://bucket/a",
        )


def test_listing_distinguishes_access_denied_from_missing_folder(spark):
    def raise_permission_error(path: str) -> str:
        raise PermissionError("The credentials have expired.")

    listing_df = storage.list_folders(
        spark.sql("SELECT '/a' AS folder"), raise_permission_error
    )
    assert sorted_rows(listing_df.select("cause", "listing_error")) == [
        ("ACCESS_DENIED", "The credentials have expired.")
    ]


def test_atomic_write_does_not_overwrite_existing_file(tmp_path):
    uri = f"file:{tmp_path}/notes/1"
    storage.write_text_atomically(uri, "first")
    with pytest.raises(FileExistsError):
        storage.write_text_atomically(uri, "second")
    assert storage.read_text(uri) == "first"

"""Tests that table appends and overwrites do not break existing readers."""

from __future__ import annotations

import pytest

from tests.support.comparing import sorted_rows
from wharfline.runtime import JOB_ERRORS
from wharfline.sources.tables import Table, list_table_names


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, f"file:{tmp_path}", "lake.shop.items")
    table.append(spark.sql("SELECT 1 AS id"))
    return table


def make_failing_df(spark):
    return spark.range(0, 4, numPartitions=4).selectExpr(
        "int(if(id < 3, id, raise_error('stop'))) AS id", "id AS more"
    )


def test_missing_table_raises_only_on_read(spark, tmp_path):
    table = Table(spark, f"file:{tmp_path}", "no.such.table")
    assert (
        not table.exists()
        and not table.has_lineage()
        and list_table_names(f"file:{tmp_path}") == []
    )
    with pytest.raises(LookupError, match="does not exist"):
        table.read()


def test_append_adds_and_widens_columns_without_rewriting_files(spark, table):
    old_files = table.read().inputFiles()
    table.append(spark.sql("SELECT 2.5D AS id, struct('a' AS x) AS box"))
    table.append(spark.sql("SELECT 3D AS id, struct('b' AS x, 1 AS y) AS box"))

    assert sorted_rows(table.read().select("id", "box.*")) == [
        (1, None, None),
        (2.5, "a", None),
        (3, "b", 1),
    ]
    assert set(old_files) < set(table.read().inputFiles())


@pytest.mark.parametrize(
    ("column", "complaint"), [("1 AS other", "lack"), ("true AS id", "would narrow")]
)
def test_append_rejects_missing_or_narrowed_columns(spark, table, column, complaint):
    with pytest.raises(
        ValueError, match=f"{complaint} these columns of lake.shop.items: id"
    ):
        table.append(spark.sql(f"SELECT {column}"))


def test_table_can_be_overwritten_with_data_read_from_itself(table):
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 1 AS next"))
    assert (
        sorted_rows(original_df),
        table.read().columns,
        sorted_rows(table.read()),
    ) == ([(1,)], ["next"], [(2,)])
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_data_and_schema_unchanged(spark, table, write):
    with pytest.raises(JOB_ERRORS):
        write(table, make_failing_df(spark))
    assert sorted_rows(table.read()) == [(1,)]


def test_failed_validation_leaves_table_unchanged(spark, table):
    def fail_validation(written_df):
        raise RuntimeError(f"{written_df.count()} rows are too many")

    with pytest.raises(RuntimeError, match="5 rows"):
        table.replace(spark.range(5), check=fail_validation)
    assert sorted_rows(table.read()) == [(1,)]


def test_concurrent_overwrite_fails_on_commit_conflict(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(
            spark.sql("SELECT 2"),
            check=lambda written_df: table.replace(spark.sql("SELECT 3")),
        )
    assert sorted_rows(table.read()) == [(3,)]


def test_external_files_are_read_but_never_modified(spark, table, tmp_path):
    external_path = str(tmp_path / "original")
    spark.range(2).write.parquet(external_path)
    table.borrow(external_path, spark.range(0).schema)
    table.append(spark.sql("SELECT 2L AS id, 'new' AS note"))
    assert sorted_rows(table.read()) == [(0, None), (1, None), (2, "new")]

    table.replace(table.read().filter("id > 0"))
    assert (table.read().count(), sorted_rows(spark.read.parquet(external_path))) == (
        2,
        [(0,), (1,)],
    )


def test_table_names_cannot_escape_warehouse_directory(spark, tmp_path):
    names = ["a.b.../../up", "lake.it's odd.100%", "plain.table"]
    for name in names:
        Table(spark, f"file:{tmp_path}/warehouse", name).append(spark.range(1))
    assert sorted(list_table_names(f"file:{tmp_path}/warehouse")) == names
    assert [entry.name for entry in tmp_path.iterdir()] == ["warehouse"]


def test_catalog_table_reflects_every_write(spark, tmp_path):
    table = Table(spark, f"file:{tmp_path}", "lake.shown.items", in_catalog=True)
    table.append(spark.sql("SELECT 1 AS id"))
    assert sorted_rows(spark.table("lake__shown.items")) == [(1,)]
    table.append(spark.sql("SELECT 2 AS id"))
    assert sorted_rows(spark.table("lake__shown.items")) == [(1,), (2,)]
    table.replace(spark.sql("SELECT 'x' AS name, 3 AS id"))
    assert sorted_rows(spark.table("lake__shown.items")) == [("x", 3)]


def test_externally_owned_catalog_table_is_not_modified(spark, tmp_path):
    spark.range(3).write.saveAsTable("default.taken")
    Table(spark, f"file:{tmp_path}", "default.taken", in_catalog=True).append(
        spark.range(1)
    )
    assert spark.table("default.taken").count() == 3

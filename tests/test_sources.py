"""Test stages, JSON file output, external tables and document fetching."""

from __future__ import annotations

import uuid

import pytest

from ridelake.sources.fetch import fetch_documents
from ridelake.sources.json_files import write_json_files
from ridelake.sources.stage import Stage, summarize_file_sizes
from ridelake.sources.tables import register_external_table
from tests.support import collect_sorted_rows, stage_files, table, values_of

SPECIAL_CHARS_PATH = "json/2021/a b+%20ü[1]*/x=1.json"


@pytest.fixture
def stage(spark, tmp_path):
    files = {
        "json/2020/01/a.json": ["é", ""],
        SPECIAL_CHARS_PATH: ["one\rline"],
        "json/_SUCCESS": ["marker"],
        "JSON/b.json": ["other case"],
        "jsonl/c.json.gz": ["packed"],
    }
    return stage_files(spark, tmp_path / "a stage", files)


def test_listing_returns_data_files_and_sizes_under_prefix(stage):
    assert collect_sorted_rows(stage.files("json/")) == [
        ("json/2020/01/a.json", 4),
        (SPECIAL_CHARS_PATH, 9),
    ]
    assert [
        stage.files(prefix).count()
        for prefix in ("", "json", "json/202", "json/2020/", "no/")
    ] == [4, 3, 2, 1, 0]


def test_listing_includes_data_files_hidden_by_spark(spark, tmp_path):
    data_paths = [
        "json/.old/_x/c.json",
        "json/2020/_late.json",
        "json/_backfill/b.json",
        "json/_day=1/d.json",
    ]
    ignored_paths = [
        "json/_temporary/0/e.json",
        "json/_backfill/_SUCCESS",
        "json/.DS_Store",
    ]
    stage = stage_files(
        spark, tmp_path, dict.fromkeys([*data_paths, *ignored_paths], ["x"])
    )
    assert collect_sorted_rows(stage.files("json/")) == [
        (path, 2) for path in data_paths
    ]
    assert values_of(stage.lines("json/_"), "file_path") == data_paths[2:]
    with pytest.raises(ValueError, match="rename json/2020/_late.json"):
        stage.lines("json/")


def test_reads_lines_only_from_requested_files(stage):
    lines_df = stage.lines_of([SPECIAL_CHARS_PATH, "jsonl/c.json.gz"])
    assert collect_sorted_rows(lines_df, "file_path", "line_text") == [
        (SPECIAL_CHARS_PATH, "one\rline"),
        ("jsonl/c.json.gz", "packed"),
    ]


def test_unrequested_files_are_not_opened(spark, tmp_path):
    stage = stage_files(spark, tmp_path, {"a.json": ["a"], "below/b.json": ["b"]})
    # Deliberately not a gzip file, so that opening it would fail.
    (tmp_path / "below/other.json.gz").write_bytes(b"made up")
    assert values_of(stage.lines_of(["a.json", "below/b.json"]), "line_text") == [
        "a",
        "b",
    ]


def test_stage_rejects_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Stage(spark, str(tmp_path / "missing"))


def test_file_sizes_are_rounded_down(spark):
    files_df = table(spark, "size_bytes bigint", [(1024**3,), (1024**3 - 1,)])
    assert collect_sorted_rows(summarize_file_sizes(files_df)) == [
        (2, 2 * 1024**3 - 1, 1.9, 1023.9)
    ]
    assert collect_sorted_rows(summarize_file_sizes(files_df.limit(0))) == [
        (0, None, None, None)
    ]


def test_json_files_respect_size_limit_when_rows_compress_poorly(spark, tmp_path):
    noise_expr = "array_join(transform(sequence(1, if(id % 10 = 0, 40, 2)), n -> sha2(id || '/' || n, 512)), '')"
    df = spark.range(300).selectExpr(
        "id", f"{noise_expr} AS noise", "if(id < 250, '01', '02') AS part"
    )
    path = tmp_path / "json"
    write_json_files(df, str(path), ["part"], 10_000, {})
    assert (
        max(file.stat().st_size for file in path.glob("part=0[12]/*.json.gz")) <= 10_000
    )
    assert collect_sorted_rows(
        spark.read.schema(df.schema).json(str(path))
    ) == collect_sorted_rows(df)


def test_document_exceeding_file_size_limit_raises(spark, tmp_path):
    df = spark.range(2).selectExpr("sha2(string(id), 512) AS noise", "1 AS part")
    with pytest.raises(ValueError, match="single document"):
        write_json_files(df, str(tmp_path / "json"), ["part"], 50, {})


def test_external_table_is_read_in_place_by_name(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    register_external_table(spark, "their_table", str(tmp_path / "theirs"))
    external_df = spark.sql("SELECT * FROM IDENTIFIER(:name)", {"name": "their_table"})
    assert values_of(external_df, "id") == [0, 1, 2]
    assert all("/theirs/" in file for file in external_df.inputFiles())


def test_each_url_is_fetched_once_and_failures_are_recorded(spark, tmp_path):
    responses = {"a": '{"é": 1, "Z": {"inner": 2}, "é": 3}', "b": "[1]", "c": "{} x"}

    def fake_fetch(url):
        (tmp_path / f"{url}-{uuid.uuid4().hex}").touch()
        return responses[url]

    fetched_df = fetch_documents(
        table(spark, "url string", [(url,) for url in [*"aabcd", None]]),
        "url",
        fake_fetch,
        2,
    )
    assert collect_sorted_rows(
        fetched_df, "url", "status", "body_bytes", "top_keys"
    ) == [
        (None, "failed", None, None),
        *[("a", "ok", 37, "Z,é")] * 2,
        ("b", "ok", 3, None),
        ("c", "not_json", 4, None),
        ("d", "failed", None, None),
    ]
    assert collect_sorted_rows(
        fetched_df.where("url = 'a'").selectExpr(
            "variant_get(document, '$.Z.inner', 'int')"
        )
    ) == [(2,), (2,)]
    assert sorted(marker_file.name[0] for marker_file in tmp_path.iterdir()) == list(
        "abcd"
    )

"""Tests that large CSV files are read in parallel and produce the same rows and errors as small files."""

from __future__ import annotations

import gzip
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from surveywaves import WaveFolder
from surveywaves.session import side_session
from surveywaves.sources import csv_pieces, raw
from tests.compare import rows
from tests.made_up import csv_text


@pytest.fixture
def read(spark, tmp_path, monkeypatch):
    """Return a function that reads ``tmp_path`` as a wave using the given split size in bytes."""

    def read_with_split_size(split_bytes: int) -> raw.RawWave:
        monkeypatch.setattr(raw, "SPLIT_BYTES", split_bytes)
        return raw.read_csv_wave(spark, WaveFolder("x", "prefixed", str(tmp_path)))

    return read_with_split_size


def test_large_file_is_parsed_across_multiple_partitions(tmp_path, settings, read):
    records = [[f"{i:05}", 'said\n"so",\n\ntwice'] for i in range(3_000)]
    (tmp_path / "long 100% export.csv").write_bytes(
        csv_text([["a", "b"], *records]).encode()
    )
    with settings({"spark.sql.files.maxPartitionBytes": "8k"}):
        parsed_df = read(8_192).rows
        partition_sizes = [
            row["count"]
            for row in parsed_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < 300
        assert len(partition_sizes) == parsed_df.rdd.getNumPartitions()
    assert rows(parsed_df) == list(map(tuple, records))


def test_preserves_all_records_when_a_task_reads_multiple_splits(
    spark, tmp_path, monkeypatch, read
):
    session = side_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.maxPartitionNum": "2",
        },
    )
    monkeypatch.setattr(csv_pieces, "side_session", lambda *_: session)
    records = [[f"{i:03}", "one\ntwo\nthree"] for i in range(600)]
    for i in range(2):
        (tmp_path / f"{i}.csv").write_bytes(
            csv_text([["a", "b"], *records[i::2]]).encode()
        )
    assert rows(read(2**20).rows) == list(map(tuple, records))


def test_special_characters_round_trip_across_split_small_and_compressed_files(
    tmp_path, read
):
    # Generate synthetic answers from random special characters.
    rng, header, chars = (
        random.Random(4),
        ["two\nlines", "", "b"],
        'aaa ,"\n\n\r\\#é\t\ufeff',
    )
    records = [
        ["".join(rng.choices(chars, k=rng.randrange(9))) or None for _ in header]
        for _ in range(4_000)
    ]
    records += [
        ["longer than\n\na split" * 500, None, "x"],
        ["one line" * 1_200, "y", None],
    ]
    for i, (line_ending, quote_all) in enumerate(
        product(["\n", "\r\n"], [False, True])
    ):
        text = csv_text([header, *records[i::4]], line_ending, quote_all)
        (tmp_path / f"part {i}.csv").write_bytes(
            f"{line_ending}{text}".encode("utf-8-sig")
        )
    (tmp_path / "short.csv").write_bytes(csv_text([header, *records[:5]]).encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(csv_text([header, *records]).encode())
    )

    raw_wave = read(4_096)
    assert raw_wave.wave.headers == tuple(header)
    assert Counter(map(tuple, raw_wave.rows.collect())) == Counter(
        map(tuple, 2 * records + records[:5])
    )


# Synthetic exports: valid edge cases that look malformed.
@pytest.mark.parametrize(
    "text",
    [
        b'a,b\n1,tela 15"\n2,x\n3,tela 27"\n4,y\n',
        b'a,b\r\n1,15"\r\n2,"x\ny"\r\n3,z',
        b"a,b\r\n1,2\r\n3,z\r",
        b'a,b\n"1\n2,3\n4,5\n6,7\n8,9\n","\n""\n"\n"\n\n\n\n\n\n\n\n\n",x',
        b'a,b\n\n\n\n\n\n\n\n\n\n\n\n\n\n\n\n1\n  \n,\n""\n1,2,3\n\xff,\xc3\nc0\na,b\n',
        b'"a\nlong\nheader\n",b\n' + b"1,2\n" * 20,
    ],
)
def test_parsed_rows_are_independent_of_split_size(tmp_path, read, text):
    (tmp_path / "export.csv").write_bytes(text)
    single_split, multi_split = read(1_024), read(7)
    assert (multi_split.wave, rows(multi_split.rows)) == (
        single_split.wave,
        rows(single_split.rows),
    )


# Synthetic malformed exports.
@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ('a,b\n1,2\n3,"four\n5,6\n7,8\n9,10\n', "is cut off"),
        ("a,b\r\n1,2\r\n3,4\r\n5,6\n", "mixes LF and CRLF"),
        ('a,"b\n1,2\n3,4\n5,6\n', "lacks a whole header"),
    ],
)
def test_parse_error_in_any_split_reports_source_file_name(tmp_path, read, text, fault):
    (tmp_path / "export.csv").write_bytes(text.encode())
    with pytest.raises(ValueError, match=f"export.csv {fault}"):
        read(7)

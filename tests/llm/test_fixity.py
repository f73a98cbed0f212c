"""Test the fixity audit on small synthetic WARC files with injected corruption."""

import gzip
import hashlib
import random
from itertools import accumulate

import pyarrow as pa
import pytest

from tests.compare import sort_rows, to_sorted_tuples
from tests.llm.memory import within_memory
from tillmart.llm.fixity import MerkleForest, audit_replicas
from tillmart.llm.warc import read_extents, split_extents

SMALL_RANGE_BYTES = (4_096, 512)


def record(number, block=None):
    block = random.Random(number).randbytes(90) if block is None else block
    return (
        b"WARC/1.1\r\nWARC-Record-ID: <%d>\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (
            number,
            len(block),
            block,
        )
    )


def compressed(number, block=None):
    return gzip.compress(record(number, block), mtime=0)


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def member_offsets(members):
    return list(accumulate(map(len, members), initial=0))


def collect_extents(data, make_record, split_size=10**9):
    file = pa.BufferReader(data)
    starts = range(0, len(data), split_size)
    return [
        extent
        for start in starts
        for extent in split_extents(file, make_record is compressed, start, split_size)
    ]


def write(tmp_path, replicas):
    for replica, archives in replicas.items():
        (tmp_path / replica).mkdir()
        for name, members in archives.items():
            path = tmp_path / replica / name
            path.parent.mkdir(exist_ok=True)
            path.write_bytes(b"".join(members))
    return {replica: str(tmp_path / replica) for replica in replicas}


def build_forest(spark, replica_dirs):
    extents = {
        replica: read_extents(spark, path) for replica, path in replica_dirs.items()
    }
    return MerkleForest.build(extents, SMALL_RANGE_BYTES)


@pytest.mark.parametrize("make", [record, compressed])
def test_corrupt_byte_does_not_affect_adjacent_records(make):
    members = [make(0, b""), make(1), make(2, record(3)), make(4, b"x" * 3_000_000)]
    data = b"".join(members)
    offsets = member_offsets(members)
    intact_extents = collect_extents(data, make)
    assert [extent[:2] for extent in intact_extents] == list(
        zip(offsets, map(len, members))
    )
    for offset in range(offsets[1], offsets[2]):
        extents = collect_extents(flip_bit(data, offset)[:-1], make)
        assert [start for start, *_ in extents] == offsets[:-1]
        assert extents[0::2] == intact_extents[0::2] and extents[1] != intact_extents[1]
        assert extents[3][1::2] == (len(members[3]) - 1, False, None)


@pytest.mark.parametrize("make", [record, compressed])
def test_extents_are_independent_of_split_size(monkeypatch, make):
    monkeypatch.setattr("tillmart.llm.warc._HEAD_BYTES", 64)
    monkeypatch.setattr("tillmart.llm.warc._READ_AHEAD_BYTES", 16)
    members = [
        b"debris" * 30,
        make(0),
        make(1, b"y" * 900),
        make(2)[:-9],
        make(3),
        b"\0" * 150,
    ]
    data = b"".join(members)
    unsplit_extents = collect_extents(data, make)
    assert [extent[2] for extent in unsplit_extents] == [
        hashlib.sha256(member).digest() for member in members
    ]
    for split_size in range(1, 400):
        assert collect_extents(data, make, split_size) == unsplit_extents


def test_reads_large_record_and_zeroed_range_within_memory_limit():
    zeros = bytes(80 * 2**20)
    members = [record(0), record(1, zeros), zeros, record(2)]
    data = b"".join(members)
    with within_memory(megabytes=40):
        extents = collect_extents(data, record)
    assert [extent[2] for extent in extents] == [
        hashlib.sha256(member).digest() for member in members
    ]
    assert [extent[3] for extent in extents] == [True, True, False, True]


def test_split_read_matches_unsplit_read(spark, tmp_path):
    archives = {"é 1%/a.warc.gz": map(compressed, range(40)), "b.warc": [record(1)]}
    (replica_dir,) = write(tmp_path, {"only": archives}).values()
    unsplit_rows, split_rows = (
        to_sorted_tuples(read_extents(spark, replica_dir, size))
        for size in (10**6, 500)
    )
    assert len(unsplit_rows) == 41 and split_rows == unsplit_rows


def test_locates_each_corruption_type_by_majority_vote(spark, tmp_path):
    plain = [record(n) for n in range(10, 16)]
    gzipped = [compressed(n) for n in range(20, 26)]
    duplicates = [record(30), record(30)]
    intact = {"a.warc": plain, "2025 é/b%.warc.gz": gzipped, "twins.warc": duplicates}
    replicas = {
        "east": intact
        | {"a.warc": [*plain[:2], flip_bit(plain[2], 70), *plain[3:], record(99)]},
        "west side": intact | {"a.warc": plain[:3] + plain[4:], "twins.warc": []},
        "tape": intact
        | {"2025 é/b%.warc.gz": [gzipped[0], flip_bit(gzipped[1], 40), *gzipped[2:]]},
    }
    findings_df = audit_replicas(spark, write(tmp_path, replicas), SMALL_RANGE_BYTES)
    offsets = member_offsets(plain)
    columns = [
        "replica",
        "archive",
        "offset",
        "record_id",
        "finding",
        "found_at",
        "votes",
    ]
    assert to_sorted_tuples(findings_df.select(columns)) == sort_rows(
        [
            ("east", "a.warc", offsets[2], "<12>", "altered", None, 2),
            ("east", "a.warc", offsets[6], "<99>", "unexpected", None, 2),
            ("west side", "a.warc", offsets[3], "<13>", "missing", None, 2),
            ("west side", "a.warc", offsets[4], "<14>", "moved", offsets[3], 2),
            ("west side", "a.warc", offsets[5], "<15>", "moved", offsets[4], 2),
            ("west side", "twins.warc", 0, "<30>", "missing", None, 2),
            ("west side", "twins.warc", len(duplicates[0]), "<30>", "missing", None, 2),
            ("tape", "2025 é/b%.warc.gz", len(gzipped[0]), "<21>", "altered", None, 2),
        ]
    )


def test_tie_break_prefers_readable_record_and_matching_subtrees_are_skipped(
    spark, tmp_path
):
    members = [compressed(number) for number in range(200)]
    corrupted = [flip_bit(members[0], 40), *members[1:]]
    replicas = {"first": {"a.warc.gz": corrupted}, "second": {"a.warc.gz": members}}
    forest = build_forest(spark, write(tmp_path, replicas))
    assert len({digest for _, digest in to_sorted_tuples(forest.roots())}) == 2

    # Drop one tree's leaves in the intact ranges; only traversing those subtrees would detect it.
    pruned_df = forest.levels[-1].filter(
        f"replica = 'first' or offset < {SMALL_RANGE_BYTES[-1]}"
    )
    findings_df = MerkleForest(
        forest.replicas, [*forest.levels[:-1], pruned_df]
    ).findings()
    assert to_sorted_tuples(findings_df.select("replica", "offset", "finding")) == [
        ("first", 0, "altered")
    ]


def test_identical_replicas_have_same_root_and_no_findings(spark, tmp_path):
    archives = {f"{number}.warc": [record(number), b"debris"] for number in range(5)}
    forest = build_forest(
        spark, write(tmp_path, {"first": archives, "second": archives})
    )
    assert len({digest for _, digest in to_sorted_tuples(forest.roots())}) == 1
    assert forest.findings().isEmpty()


def test_empty_replicas_have_no_findings(spark, tmp_path):
    assert audit_replicas(spark, write(tmp_path, {"first": {}, "second": {}})).isEmpty()

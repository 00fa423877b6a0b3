"""The archives and pages in these tests, including corrupt and adversarial ones, are synthetic."""

import gzip
import random

import pytest

from loadledger.llm import queries
from loadledger.llm.warc_reader import CorruptArchiveError, read_warc
from loadledger.llm.warc_writer import write_warc
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, load_sample_table
from tests.support import (
    assert_same_rows,
    create_df,
    get_sample_folder,
    session_settings,
    collect_tuples,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(block, length=None):
    length = len(block) if length is None else length
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d" % length
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, block)


def collect_payloads(records_df):
    return sorted(
        payload for (payload,) in collect_tuples(records_df.select("payload"))
    )


@pytest.mark.parametrize("split_bytes", [331, 10**8])
def test_magic_bytes_in_payload_do_not_start_a_record(
    spark, tmp_path, at_scale, split_bytes
):
    rng = random.Random(10)
    adversarial_blocks = [
        b"",
        b"WARC/1.",
        b"WARC/1." + record(b"after a doubled magic"),
        b"\r\n\r\nWARC/1.1\r\n",
        record(b"nested") * 3,
        record(record(b"twice nested")),
        # This embedded record ends at the same offset as its parent, so it links to the next real record.
        record(b"merging")[:-4],
        record(b"overlong", 10**9),
        rng.randbytes(900),
    ]
    blocks = adversarial_blocks + rng.choices(adversarial_blocks, k=40)
    (tmp_path / "one.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "two.warc.gz").write_bytes(
        b"".join(gzip.compress(record(b)) for b in adversarial_blocks)
    )
    (tmp_path / "empty.warc").touch()
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        records_df = read_warc(spark, str(tmp_path))
    assert collect_payloads(records_df) == sorted(blocks + adversarial_blocks)


def test_corruption_raises_if_strict_and_otherwise_skips_rest_of_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"a") + record(record(b"inner") + b"rest")[:-6]
    )
    (tmp_path / "noise.warc").write_bytes(
        record(b"b") + record(b"c") + b"noise" + record(b"lost")
    )
    (tmp_path / "other.warc").write_bytes(b"no archive" + record(b"quoted"))
    with pytest.raises(CorruptArchiveError, match=r"\.warc lead to byte"):
        read_warc(spark, str(tmp_path))
    assert collect_payloads(read_warc(spark, str(tmp_path), strict=False)) == [
        b"a",
        b"b",
        b"c",
    ]


def test_written_archives_can_be_parsed_sequentially(spark, tmp_path):
    rows = [
        (2, "http://b/ x\r\nFake: 1", "é!"),
        (1, None, "é!"),
        (3, "c", "s"),
        (4, "d", "s"),
    ]
    write_warc(
        create_df(spark, rows, PAGES_SCHEMA),
        f"{tmp_path}/out",
        least_revisit_bytes=2,
        gzip=True,
    )
    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/part-*")
    )
    records = {}
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and remaining[size : size + 4] == b"\r\n\r\n"
        records[int(fields["WARC-Page-ID"])] = fields | {
            "body": remaining[:size].split(b"\r\n\r\n")[1]
        }
        remaining = remaining[size + 4 :]
    assert [records[n]["body"] for n in (1, 2, 3, 4)] == [
        "é!".encode(),
        b"",
        b"s",
        b"s",
    ]
    assert records[2]["WARC-Refers-To"] == records[1]["WARC-Record-ID"]
    assert records[2]["WARC-Payload-Digest"] == records[1]["WARC-Payload-Digest"]
    assert records[2]["WARC-Target-URI"] == "http://b/%20x%0D%0AFake:%201"


def test_edge_case_pages_round_trip(spark, tmp_path, at_scale):
    texts = [*EDGE_CASE_TEXTS, record(b"nested").decode(), "\r\n\r\n", "WARC/1."] * 2
    pages = [(-index, "http://WARC/1.0", html) for index, html in enumerate(texts)]
    tied_pages = [(50, "u", "tie"), (50, "u", "tie"), (None, "v", "tie")]
    write_warc(create_df(spark, pages + tied_pages, PAGES_SCHEMA), f"{tmp_path}/out")
    [tied_record] = brute_force.build_archive_records([(50, "tie")])
    assert_same_rows(
        queries.describe_pages(read_warc(spark, f"{tmp_path}/out")),
        brute_force.build_archive_records([page[::2] for page in pages])
        + [tied_record, tied_record, (None, *tied_record[1:3], "revisit", 50)],
    )


def test_sample_pages_round_trip(spark):
    pages = load_sample_table("pages")
    expected = brute_force.build_archive_records(
        zip(pages["page_id"], pages["html"], strict=True)
    )
    assert_same_rows(
        queries.warc_round_trip(spark, get_sample_folder("sf0.01")), expected
    )

"""Envelope codec tests. All payloads and lines, including the corrupted ones, are synthetic."""

import base64
import itertools
import random

import numpy as np

from stillwatch.operators import envelope
from tests import fleet, naive
from tests.fleet import make_payload

HEADER = {"camera_id": 7, "frame_no": 3, "ts": 5, "shape": [1, 1, 3], "dtype": "|u1"}
TEXT = b'{"frame_no":3,"shape":[1,1,3],"dtype":"|u1"}'


def changed(**overrides):
    return make_payload(HEADER | overrides, b"abc")


PAYLOADS_BY_ERROR = {
    None: [
        changed(),
        changed(camera_id=None, ts=None, extra={"frame_no": "x"}),
        changed(camera_id=-(2**63), frame_no=2**63 - 1, ts=2**63 - 1),
        make_payload(b" \n" + TEXT + b"\t", b"abc"),
    ],
    "tag": [
        None,
        b"",
        b"FRM",
        make_payload(HEADER, b"abc", tag=b"FRM0"),
        b"\x80\x04cos\nsystem\n.",
    ],
    "header": [
        b"FRM1",
        b"FRM1\0\0",
        b"FRM1\0\0\0\0",
        b"FRM1\xff\xff\xff\xff" + TEXT,
        changed()[:20],
        *(
            make_payload(text, b"abc")
            for text in [b"null", b"3", b"{}", b"[" + TEXT + b"]"]
        ),
        *(
            make_payload(TEXT + suffix, b"abc")
            for suffix in [b"x", b"]}", b"," + TEXT, b"\0"]
        ),
        make_payload(TEXT.replace(b'"', b"'"), b"abc"),
        make_payload(TEXT.replace(b"{", b'{"note":"\xff",'), b"abc"),
        *(changed(frame_no=value) for value in [None, -1, "3", 3.0, True, 2**63]),
        *(changed(shape=value) for value in ["1,1,3", [1, None, 3], [1, 1.5, 3], {}]),
        *(
            changed(camera_id="7"),
            changed(ts=""),
            changed(dtype=1),
            changed(dtype=["|u1"]),
        ),
    ],
    "dtype": [
        changed(dtype=None),
        changed(dtype="|U1"),
        changed(dtype="<u2", shape=[]),
    ],
    "shape": [
        changed(shape=s)
        for s in [None, [], [1, 3], [3, 1, 1], [-1, -1, 3], [1, 1, 3, 1]]
    ],
    "length": [changed()[:-1], changed() + b"d", changed(shape=[2**62, 2**62, 3])],
}


def test_decode_reports_first_validation_error(spark):
    cases = [
        (error, content)
        for error, payloads in PAYLOADS_BY_ERROR.items()
        for content in payloads
    ]
    decoded_df = envelope.decode(
        spark.createDataFrame(cases, "expected string, content binary")
    )
    for row in fleet.to_dicts(decoded_df):
        assert row["error"] == row["expected"], row["content"]
        frame = {name: row[name] for name in envelope.FRAME_COLUMNS}
        assert frame == (
            dict.fromkeys(frame) if row["error"] else naive.decode(row["content"])
        )


def test_decode_matches_strict_parser_on_corrupted_payloads(spark):
    rng, corrupted = random.Random(1), []
    for _ in range(3000):
        content = bytearray(changed(ts=1234, note="é"))
        content[rng.randrange(len(content))] = rng.choice(b'\0\xff\\ "{}[],:.-e019')
        corrupted.append((bytes(content),))
    for row in fleet.to_dicts(
        envelope.decode(spark.createDataFrame(corrupted, "content binary"))
    ):
        frame = (
            None
            if row["error"]
            else {name: row[name] for name in envelope.FRAME_COLUMNS}
        )
        assert frame == naive.decode(row["content"]), row["content"]


def test_encode_decode_round_trip(spark):
    rng = np.random.default_rng(1)
    rows = fleet.make_recording(
        rng.integers(256, size=(n, 40, 3)) for n in range(1, 20)
    )
    rows[0] |= {"ts": None, "camera_id": -1, "frame_no": 2**40}
    rows[1] |= {"ts": -1}
    frames_df = fleet.table(spark, "frames", rows).select(envelope.FRAME_COLUMNS)
    from_binary_df = envelope.decode(envelope.encode(frames_df).select("content"))
    from_lines_df = envelope.decode_lines(
        envelope.encode_lines(frames_df).select("value")
    )
    for decoded_df in from_binary_df, from_lines_df:
        assert fleet.to_dicts(
            envelope.filter_decoded_frames(decoded_df)
        ) == fleet.to_dicts(frames_df)


def test_only_padded_standard_base64_is_accepted(spark):
    line = base64.b64encode(changed()).decode()
    fragments = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("A/= -é", repeat=n)
    ]
    lines = [
        None,
        f"\t{line} \r\n",
        f"\f{line}",
        *fragments,
        *(f"QUJD{end}" for end in fragments),
    ]
    lines += [f"QU{middle}JD" for middle in fragments] + [
        f"{start}QUJD" for start in fragments
    ]
    lines_df = spark.createDataFrame([(value,) for value in lines], "value string")
    for value, error in (
        envelope.decode_lines(lines_df).select("value", "error").collect()
    ):
        assert (error == "base64") == (naive.decode_base64_line(value) is None), repr(
            value
        )

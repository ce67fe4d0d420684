import base64

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparklake.functions import crc32c as kernel
from sparklake.plans import checksums
from tests.compare import duck

TABLE = []
for v in range(256):
    c = v
    for _ in range(8):
        c = (c >> 1) ^ 0x82F63B78 if c & 1 else c >> 1
    TABLE.append(c)


def slow_crc(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for b in data:
        crc = TABLE[(crc ^ b) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def b64(crc):
    return base64.b64encode(crc.to_bytes(4, "big")).decode()


def test_known_values():
    assert kernel.crc32c(b"") == 0
    assert kernel.crc32c(b"123456789") == 0xE3069283
    assert kernel.crc32c(b"\x00" * 32) == 0x8A9136AA
    assert kernel.crc32c(b"\xff" * 32) == 0x62A8AB43
    assert kernel.to_base64(0xE3069283) == "4waSgw=="


def test_lanes_of_a_long_text_are_joined_without_general_shifts(monkeypatch):
    shifts, shift_one = [], kernel._shift_one
    monkeypatch.setattr(kernel, "_shift_one", lambda crc, n: shifts.append(n) or shift_one(crc, n))
    data = bytes(range(256)) * 40
    assert kernel.crc32c(data) == slow_crc(data)
    assert shifts == [len(data)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=3000), max_size=12))
def test_segments_match_bytewise(blobs):
    data = np.frombuffer(b"".join(blobs), dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(b) for b in blobs])]).astype(np.int64)
    got = kernel.crc32c_segments(data, offsets)
    assert [int(x) for x in got] == [slow_crc(b) for b in blobs]


@settings(max_examples=40, deadline=None)
@given(st.binary(max_size=2000), st.binary(max_size=2000))
def test_combine_law(a, b):
    got = kernel.combine(np.array([kernel.crc32c(a)], np.uint32), np.array([kernel.crc32c(b)], np.uint32), np.array([len(b)]))
    assert int(got[0]) == kernel.crc32c(a + b)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.binary(max_size=5000), max_size=5))
def test_a_checksum_goes_on_from_the_bytes_before(chunks):
    total = 0
    for chunk in chunks:
        total = kernel.crc32c(chunk, total)
    assert total == kernel.crc32c_stream(chunks) == slow_crc(b"".join(chunks))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_blob_checksums_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    blobs = duck(tables).execute("SELECT object_id, content FROM object_blobs").fetchall()
    exp = sorted((i, len(c), slow_crc(c), b64(slow_crc(c))) for i, c in blobs)
    got = sorted(tuple(r) for r in checksums.blob_checksums(spark, tables).collect())
    assert got == exp


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_part_checksums_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    blobs = duck(tables).execute("SELECT object_id, content FROM object_blobs").fetchall()
    exp = []
    for i, c in blobs:
        n = max(-(-len(c) // 4096), 1)
        for p in range(n):
            part = c[p * 4096:(p + 1) * 4096]
            exp.append((i, p + 1, p * 4096, min((p + 1) * 4096, len(c)) - 1, b64(slow_crc(part))))
    got = sorted(tuple(r) for r in checksums.blob_part_checksums(spark, tables).collect())
    assert got == sorted(exp)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mirror_checksum_audit_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    blobs = con.execute("SELECT object_id, bucket, object_key, content FROM object_blobs").fetchall()
    targets = dict(con.execute(
        "SELECT object_key, checksum_crc32c FROM target_objects WHERE bucket = 'dlh-hub-mirror' "
        "AND checksum_crc32c IS NOT NULL AND NOT contains(checksum_crc32c, '-')").fetchall())
    exp = []
    for i, b, k, c in blobs:
        key = "mirror/" + b + "/" + k.lstrip("/")
        if key in targets and targets[key] != b64(slow_crc(c)):
            exp.append((i, key, b64(slow_crc(c)), targets[key]))
    assert sorted(tuple(r) for r in checksums.mirror_checksum_audit(spark, tables).collect()) == sorted(exp)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_composite_checksums_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    parts = {}
    for upload, number, crc in con.execute("SELECT upload_id, part_number, checksum_crc32c FROM upload_parts").fetchall():
        parts.setdefault(upload, {})[number] = crc
    latest = {}
    for row in con.execute("SELECT bucket, object_key, etag, completed_at, upload_id FROM multipart_uploads "
                           "WHERE completed_at IS NOT NULL").fetchall():
        latest[row[:3]] = max(latest.get(row[:3], row[3:]), row[3:])
    exp = []
    for bucket, key, etag, recorded in con.execute("SELECT bucket, object_key, etag, checksum_crc32c FROM target_objects "
                                                   "WHERE contains(checksum_crc32c, '-')").fetchall():
        crcs = [c for _, c in sorted(parts.get(latest.get((bucket, key, etag), (None, None))[1], {}).items())]
        good = crcs and all(c is not None and len(c) == 8 and len(base64.b64decode(c)) == 4 for c in crcs)
        expected = f"{b64(slow_crc(b''.join(map(base64.b64decode, crcs))))}-{len(crcs)}" if good else None
        exp.append((bucket, key, recorded, expected, "unknown" if not good else "match" if expected == recorded else "mismatch"))
    got = sorted((tuple(r) for r in checksums.composite_checksum_audit(spark, tables).collect()), key=repr)
    assert got == sorted(exp, key=repr)

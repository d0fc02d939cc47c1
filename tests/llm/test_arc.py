"""ARC conversion: both versions, repeated payloads, bytes that are not UTF-8, and broken files."""

import gzip

import pytest

from switchyard.llm.arc import convert, parse_arc, read_arc, read_warc, sha1_digest, with_response

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def archive(version, records):
    """A made-up ARC file."""
    extra = b" 200 - - 0 f.arc" if version == 2 else b""
    about = f"{version} 0 Example\n{V2 if version == 2 else V1}\n".encode()
    parts = [b"filedesc://f.arc 0.0.0.0 19990101000000 text/plain%b %d\n%b" % (extra, len(about), about)]
    parts += [b"%b 192.0.2.7 %b text/html%b %d\n%b" % (url, date, extra, len(block), block) for url, date, block in records]
    return b"\n".join(parts) + b"\n"


def test_round_trip(spark, tmp_path):
    head = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    odd = b"\xff\xfe WARC/1.0\r\n\r\nhttp://x 1 2 3 4\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/1.arc").write_bytes(archive(1, [(b"http://b", b"20010203040506", head + b"same"), (b"http://c", b"20010203040507", head + odd)]))
    (tmp_path / "arc/2.arc.gz").write_bytes(gzip.compress(archive(2, [(b"http://a", b"20010101000000", head + b"same"), (b"dns:a", b"20010101", b"1.2.3.4"), (b"http://e", b"20020101000000", head)])))
    assert read_arc(spark, str(tmp_path / "arc")).count() == 5
    convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    found = {r.uri: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {u: (r.type, bytes(r.payload)) for u, r in found.items()} == {
        "http://a": ("response", b"same"),
        "http://b": ("revisit", b""),
        "http://c": ("response", odd),
        "dns:a": ("resource", b"1.2.3.4"),
        "http://e": ("response", b""),
    }
    assert found["http://b"].refers_to == found["http://a"].record_id
    assert found["http://b"].digest == sha1_digest(b"same") and found["http://b"].date == "2001-02-03T04:05:06Z"


def test_repeated_captures_are_records_of_their_own(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    capture = (b"http://a", b"20010101000000", b"HTTP/1.0 200 OK\r\n\r\nsame")
    later = (b"http://b", b"20020101000000", b"HTTP/1.0 200 OK\r\n\r\nsame")
    (tmp_path / "arc/1.arc").write_bytes(archive(1, [capture, capture, later]))
    (tmp_path / "arc/2.arc").write_bytes(archive(2, [later, capture]))
    convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    found = with_response(read_warc(spark, str(tmp_path / "warc")), "uri").collect()
    assert len({r.record_id for r in found}) == 5
    assert sorted((r.uri, r.type, r.response or "") for r in found) == [
        ("http://a", "response", ""),
        ("http://a", "revisit", "http://a"),
        ("http://a", "revisit", "http://a"),
        ("http://b", "revisit", "http://a"),
        ("http://b", "revisit", "http://a"),
    ]


def test_broken_files_are_refused():
    whole = archive(1, [(b"http://b", b"20010203040506", b"0123456789")])
    with pytest.raises(ValueError, match="ends early"):
        list(parse_arc(whole[:-5]))
    with pytest.raises(ValueError, match="not an ARC header"):
        list(parse_arc(whole + b"http://c 1.1.1.1 5\n12345"))
    assert list(parse_arc(b"")) == []

"""Edge cases of URL, visit-log and message parsing, on small rows built here."""

import re
import urllib.parse

import pytest

from shopmetrics.functions.urls import url_domain
from shopmetrics.operators import messages as msg
from shopmetrics.sources.tables import read_table


def python_domain(url):
    """The domain rule written plainly in Python, as an independent check."""
    if url is None:
        return None
    u = urllib.parse.unquote(re.sub(r"(https*://)+", "http://", url).strip())
    scheme = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*):", u)
    if not scheme or scheme.group(1).lower() not in ("http", "https"):
        return None
    auth = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", u)
    host = auth.group(1) if auth else ""
    if host.startswith("www."):
        host = host[4:]
    return host or None


DOMAIN_CASES = [
    ("https://www.a.test/x", "a.test"),
    ("http://https://b.test/", "b.test"),
    ("  http://C.test:8080/p q  ", "C.test:8080"),
    ("http://a%2Etest%2Fp", "a.test"),
    ("http://a+b.test/%zz", "a+b.test"),
    ("http://www.www.a.test", "www.a.test"),
    ("HTTP://WWW.a.test", "WWW.a.test"),
    ("http://u@a.test?q=1", "u@a.test"),
    ("http://пример.test/", "пример.test"),
    ("https://a.test#frag", "a.test"),
    ("http://www.", None),
    ("http:/a.test", None),
    ("ftp://a.test/", None),
    ("a.test/x", None),
    ("", None),
    (None, None),
]


def test_domain_examples(spark):
    df = spark.createDataFrame(DOMAIN_CASES, "url string, expected string")
    got = {r.url: r.domain for r in df.select("url", url_domain("url").alias("domain")).collect()}
    assert got == {u: e for u, e in DOMAIN_CASES}


# Visit log lines, made up for the test: (line, expected (uid, url, ts_ms) or None).
LINES = [
    ("1\t1.5\thttp://a", ("1", "http://a", 1500)),
    ("1\t1.5", None),
    ("1\t1.5\thttp://a\textra", None),
    ("-\t1.5\thttp://a", None),
    ("abc\t1.5\thttp://a", None),
    ("1.5\t1.5\thttp://a", None),
    ("1\tnan\thttp://a", None),
    ("1\t\thttp://a", None),
    ("1\tinf\thttp://a", None),
    ("1\t1.5\tftp://a", None),
    ("1\t1.5\tHTTP://a", None),
    ("1\t1.5\thttp://a\t", ("1", "http://a", 1500)),
    (" \r1\t2\thttp://a b \r\n", ("1", "http://a b", 2000)),
    ("-78\t1.005\thttp://a", ("-78", "http://a", 1004)),
    ("+05\t1e3\thttp://a", ("5", "http://a", 1000000)),
    ("000\t-1.5\thttp://a", ("0", "http://a", -1500)),
    ("-0\t.5\thttp://a", ("0", "http://a", 500)),
    ("18446744073709551794\t1\thttp://a", ("18446744073709551794", "http://a", 1000)),
    ("1\t1e300\thttp://a", None),
    ("", None),
]


# Click message payloads, made up for the test, with the decoded fields expected.
PAYLOADS = [
    ('{"timestamp": 1709000000123, "item_price": 12, "detectedDuplicate": false, "detectedCorruption": false,'
     ' "partyId": "p", "eventType": "itemBuyEvent"}',
     {"timestamp": 1709000000123, "item_price": 12, "detectedDuplicate": False, "partyId": "p"}),
    ('{"timestamp": 1709000000, "item_price": "-7", "detectedDuplicate": 0, "detectedCorruption": 1,'
     ' "partyId": 42, "x": {"nested": [1]}}',
     {"timestamp": 1709000000, "item_price": -7, "detectedDuplicate": False, "detectedCorruption": True,
      "partyId": "42"}),
    ('{"timestamp": "1709000000123", "item_price": "12.5", "detectedDuplicate": "false", "partyId": true,'
     ' "sessionId": {"a": 1}}',
     {"timestamp": None, "item_price": None, "detectedDuplicate": None, "partyId": None, "sessionId": None}),
    ('{"item_price": 99999999999, "detectedDuplicate": 2, "firstInSession": null}',
     {"item_price": None, "detectedDuplicate": None, "firstInSession": None}),
    ('{"timestamp": 17', {"timestamp": None}),
    ("null", {"timestamp": None}),
    ("[]", {"timestamp": None}),
    ("", {"timestamp": None}),
    ("{}", {"timestamp": None, "partyId": None}),
    ("not json", {"timestamp": None}),
]


def test_decode_payload_types(spark):
    rows = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "msg_offset bigint, value string")
    decoded = {r.msg_offset: r.asDict() for r in msg.decode_messages(rows).collect()}
    for i, (_, expected) in enumerate(PAYLOADS):
        for k, v in expected.items():
            assert decoded[i][k] == v, (i, k, decoded[i][k], v)


def test_clean_events_drop_flagged_and_undecodable(spark):
    rows = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "msg_offset bigint, value string")
    kept = msg.clean_events(rows).collect()
    assert [r.partyId for r in kept] == ["p"]
    assert str(kept[0].event_time) .startswith("2024-02-27")


def test_price_casts_keep_text(spark):
    rows = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "msg_offset bigint, value string")
    got = {r.msg_offset: (r.price_text, r.item_price) for r in msg.price_casts(rows).collect()}
    assert got == {0: ("12", 12), 1: ("-7", -7), 2: ("12.5", None), 3: ("99999999999", None)}


def test_only_whole_json_objects_count(spark):
    # Payloads made up for the test: text after the object, two objects, white space, other values.
    texts = {'{"a": 1} junk': False, '{"a": 1}{"b": 2}': False, '{}, {}': False, '{},"w":1': False, '\n\t {"a": 1}\r\n': True,
             '[1]': False, 'null': False, '': False, '{}': True}
    rows = spark.createDataFrame(list(texts.items()), "value string, ok boolean")
    parsed = msg.parse_messages(rows, keep=("value", "ok"))
    assert parsed.filter("(payload IS NOT NULL) <> ok").isEmpty()


def test_times_out_of_range_are_null(spark):
    from shopmetrics.functions.time import millis_to_timestamp

    rows = spark.createDataFrame([(9223372036854775807,), (10**17,), (0,)], "ms bigint")
    assert rows.filter(millis_to_timestamp("ms").isNotNull()).count() == 1


def test_event_time_unit_can_be_seconds(spark):
    rows = spark.createDataFrame([(0, '{"timestamp": 1709000000, "detectedDuplicate": false, '
                                      '"detectedCorruption": false}')], "msg_offset bigint, value string")
    ms = msg.clean_events(rows).first().event_time
    s = msg.clean_events(rows, ts_unit="s").first().event_time
    assert (ms.year, s.year) == (1970, 2024)


def test_numbers_keep_their_text_and_repeated_keys_are_decoded(spark):
    cases = [('{"item_price": 12.50, "item_id": 1e3}', "12.50", "1e3"), ('{"item_price": 7,"item_id":"a,5 ,"}', "7", "a,5 ,"),
             ('{"referer":"x\\\\\\" 1,2","item_id":-0, "item_price":"007"}', "007", "-0"),
             ('{"item_price":1,"item_price":2.0,"item_id":123456789012345678901234567890.10}', "2.0", "123456789012345678901234567890.10")]
    rows = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(cases)], "msg_offset long, value string")
    prices = {r.msg_offset: r.price_text for r in msg.price_casts(rows).collect()}
    ids = {r.msg_offset: r.item_id for r in msg.decode_messages(rows).collect()}
    assert [(prices[i], ids[i]) for i in range(len(cases))] == [case[1:] for case in cases]

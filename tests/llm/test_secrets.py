import re
import time

from fillrate.llm import secrets

# made-up source and configuration; none of the credentials is real
CODE = '''k = "Abcdef99xyz!"
other = k
dbPwd: str = other
password = "p@ss!word1"
password_hint = "your dog's1"
cfg["client_secret"] = "abcdef!123"
export DB_PASS_KEY=zz9!aaaa
PRIV_PWD=$k
token = get("abc")
pwd = "abc" + "def!!!"
title = "Abcdef99xyz?"
'''


def found(text, kind):
    return [text[a:b] for k, a, b in secrets.find_in(text) if k == kind]


def test_constants_reach_sensitive_names():
    assert found(CODE, "literal") == ["Abcdef99xyz!", "p@ss!word1", "abcdef!123", "zz9!aaaa", "abc", "def!!!"]
    assert found("Password: required reading, the key: point\n", "literal") == []


def test_patterns_match_plain_search():
    text = "é😀 Token: 'abc123' token=abc TOKEN==x12345 AKIA" + "Z9" * 8 + " AKIA1 " + "0f" * 12 + " " + "0f" * 11
    assert found(text, "assign") == ["Token: 'abc123", "TOKEN==x12345"]
    assert found(text, "access") == ["AKIA" + "Z9" * 8]
    assert found(text, "hex") == [m for m in re.findall("[0-9a-f]+", text) if len(m) >= 24]


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, CODE), (3, CODE)], "doc_id long, text string")
    got = [len(r[0]) for r in rows.select(secrets.secret_spans("text")).collect()]
    assert got == [0, 0, len(secrets.find_in(CODE)), len(secrets.find_in(CODE))]
    assert rows.limit(0).select(secrets.secret_spans("text")).count() == 0


def test_long_texts_take_linear_time():
    begun = time.monotonic()
    for part in ("a:", "a=+", "a:b", "token=\" ", "a\"", "x=x+\"a\"\n", "a = b + ", "a=\"b\"+"):
        secrets.find_in(part * 50_000)
    assert time.monotonic() - begun < 20

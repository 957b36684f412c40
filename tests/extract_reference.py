"""A plain-Python statement of how one extract line is parsed, for tests."""

import csv
import datetime
import re

INT = re.compile(r"^[+-]?[0-9]+$")
DOUBLE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$")

KINDS = {
    "runs": ["str", "int", "int", "ts", "ts", "str"],
    "tags": ["long", "str", "int", "int", "int", "long", "double", "int", "str", "long", "int", "int"],
    "timeline": ["ts", "str", "int", "int", "str"],
}


def kind_of(name):
    if "wetbench_runs_" in name:
        return "runs"
    if "wetbench_tags_" in name:
        return "tags"
    if name.endswith("reporting_timeline.csv"):
        return "timeline"
    return None


def convert(kind, text):
    if text is None:
        return None
    if kind == "str":
        return text
    if kind in ("int", "long"):
        if not INT.match(text):
            raise ValueError(text)
        v = int(text)
        bound = 2**31 if kind == "int" else 2**63
        if not -bound <= v < bound:
            raise ValueError(text)
        return v
    if kind == "double":
        if not DOUBLE.match(text):
            raise ValueError(text)
        return float(text)
    if not TS.match(text):
        raise ValueError(text)
    return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")


def parse(kind, line):
    """(reason, values): reason is None, 'field_count' or 'bad_value'."""
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("﻿"):
        line = line[1:]
    fields = next(csv.reader([line])) if line else [""]
    if line == "":
        fields = [""]
    types = KINDS[kind]
    if len(fields) != len(types):
        return "field_count", None
    values = [f if f != "" else None for f in fields]
    try:
        return None, [convert(t, v) for t, v in zip(types, values)]
    except ValueError:
        return "bad_value", None

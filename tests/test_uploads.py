"""Upload parsing against a plain Python reading of the same CSV lines."""

import csv
import re
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions.text import csv_fields, csv_value
from creditlens.plans import uploads as UP
from creditlens.sources import uploads as U
from creditlens.sources.tables import read_table

WS = "\t\n\x0b\x0c\r\x85" + "".join(chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) in ("Zs", "Zl", "Zp"))
NUMBER = re.compile(r"^[+-]?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?([eE][+-]?\d+)?$", re.ASCII)


def strip(s):
    return s.strip(WS)


def clean(field):
    f = strip(field)
    return None if f in S.NULL_TOKENS else f


def parse_date(s):
    if s is None:
        return None
    for pat in (r"^(\d{4})-(\d{2})-(\d{2})$", r"^(\d{2})/(\d{2})/(\d{4})$"):
        m = re.match(pat, s)
        if m:
            g = m.groups()
            y, mo, d = (g[0], g[1], g[2]) if pat.startswith(r"^(\d{4})") else (g[2], g[1], g[0])
            try:
                return date(int(y), int(mo), int(d))
            except ValueError:
                return None
    return None


def brute_force(uploads, aliases):
    """Plain Python: the expected cleaned rows and quarantined lines."""
    alias = {}
    for a in sorted(aliases, key=lambda r: r["seq"]):
        alias[a["alias"]] = a["canonical"]
    by_upload = {}
    for r in uploads:
        by_upload.setdefault(r["upload_id"], []).append(r)
    first = {}
    for uid, rows in by_upload.items():
        head = next(r for r in rows if r["line_no"] == 0)
        key = (head["received_at"], uid)
        if head["file_name"] not in first or key < first[head["file_name"]]:
            first[head["file_name"]] = key
    keep = {uid for _, uid in first.values()}
    cleaned, quarantined = {}, set()
    for uid in keep:
        rows = sorted(by_upload[uid], key=lambda r: r["line_no"])
        header_text = re.sub("\r$", "", re.sub("^﻿", "", rows[0]["line"]))
        names = [alias.get(strip(h), strip(h)) for h in header_text.split(",")]
        for r in rows[1:]:
            text = re.sub("\r$", "", re.sub("^﻿", "", r["line"]))
            if strip(text) == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(names):
                quarantined.add((uid, r["line_no"]))
                continue
            values = {}
            for c in S.UPLOAD_EXPECTED_COLUMNS:
                values[c] = clean(fields[names.index(c)]) if c in names else None
            bad = False
            row = [uid, r["line_no"], values["response_ref"], values["agent_code"], parse_date(values["collected_on"])]
            for c in S.NUMERIC_ANSWERS:
                v = values[c]
                if v is not None and not NUMBER.match(v):
                    bad, v = True, None
                row.append(None if v is None else float(v.replace(",", "")))
            row += [values[c] for c in S.CATEGORICAL_ANSWERS]
            ds = row[5 + S.NUMERIC_ANSWERS.index("daily_sales")]
            row.append(1 if ds is not None and ds >= 5000 else 0)
            if bad:
                quarantined.add((uid, r["line_no"]))
            cleaned[(uid, r["line_no"])] = tuple(row)
    return cleaned, quarantined


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_ingest_matches_plain_python(spark, request, folder):
    d = request.getfixturevalue(folder)
    uploads = read_table(spark, d, "survey_uploads").collect()
    aliases = read_table(spark, d, "field_aliases").collect()
    expected, quarantined = brute_force(uploads, aliases)
    parsed = UP.parsed_uploads(spark, d)
    got = {(r["upload_id"], r["line_no"]): tuple(r) for r in parsed.cleaned.collect()}
    assert set(got) == set(expected)
    for k, row in expected.items():
        assert got[k] == row, (k, got[k], row)
    assert {(r["upload_id"], r["line_no"]) for r in parsed.quarantine.collect()} == quarantined


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_numeric_text_counts_match_plain_python(spark, request, folder):
    d = request.getfixturevalue(folder)
    uploads = read_table(spark, d, "survey_uploads").collect()
    alias = {}
    for a in sorted(read_table(spark, d, "field_aliases").collect(), key=lambda r: r["seq"]):
        alias[a["alias"]] = a["canonical"]
    heads = {r["upload_id"]: r["line"] for r in uploads if r["line_no"] == 0}
    present = {c: 0 for c in S.NUMERIC_ANSWERS}
    bad = {c: 0 for c in S.NUMERIC_ANSWERS}
    for r in uploads:
        if r["line_no"] == 0:
            continue
        text = re.sub("\r$", "", re.sub("^﻿", "", r["line"]))
        if strip(text) == "":
            continue
        names = [alias.get(strip(h), strip(h)) for h in re.sub("\r$", "", re.sub("^﻿", "", heads[r["upload_id"]])).split(",")]
        fields = next(csv.reader([text]))
        for c in S.NUMERIC_ANSWERS:
            if c in names and names.index(c) < len(fields):
                v = clean(fields[names.index(c)])
                if v is not None:
                    present[c] += 1
                    bad[c] += 0 if NUMBER.match(v) else 1
    got = {r["column_name"]: (r["n_present"], r["violations"]) for r in UP.check_numeric_text(spark, d).collect()}
    assert got == {c: (present[c], bad[c]) for c in S.NUMERIC_ANSWERS}


def test_csv_quoting_and_tokens(spark):
    # Made-up upload: quoted thousands, padded numbers, missing tokens, a bad number,
    # a short line, a blank line, a byte-order mark and carriage returns.
    lines = [
        (1, "a.csv", 0, "﻿ref,Daily Sales,age,business_type\r"),
        (1, "a.csv", 1, 'R1,"5,000", 40 ,retail\r'),
        (1, "a.csv", 2, "R2,N/A,5k, Retail "),
        (1, "a.csv", 3, "R3,4999"),
        (1, "a.csv", 4, "   "),
        (1, "a.csv", 5, 'R5,"1e3",-,"say ""hi"""'),
    ]
    uploads = spark.createDataFrame(
        [(u, f, n, l, None) for u, f, n, l in lines], "upload_id long, file_name string, line_no int, line string, received_at timestamp_ntz"
    ).withColumn("received_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    aliases = spark.createDataFrame([("ref", "response_ref", 1), ("Daily Sales", "daily_sales", 2)], "alias string, canonical string, seq int")
    parsed = U.parse_uploads(uploads, aliases, UP.SURVEY_UPLOAD)
    rows = {r["line_no"]: r for r in parsed.cleaned.collect()}
    assert set(rows) == {1, 2, 5}
    assert rows[1]["daily_sales"] == 5000.0 and rows[1]["age"] == 40.0 and rows[1]["qualified_status"] == 1
    assert rows[2]["daily_sales"] is None and rows[2]["age"] is None and rows[2]["business_type"] == "Retail"
    assert rows[5]["daily_sales"] == 1000.0 and rows[5]["business_type"] == 'say "hi"'
    reasons = {r["line_no"]: r["reason"] for r in parsed.quarantine.collect()}
    assert reasons == {2: "bad_number:age", 3: "field_count"}


def test_fields_follow_csv_quoting(spark):
    # Made-up lines: stray, doubled, unclosed and very many quotes, empty fields.
    lines = [
        'R1,shop 5" pipe,3', 'a,"b,c",d', '"x ""y"" z",,', '"closed"late,1', '"un,closed', ',', 'plain', ' "lead",2', '""', '"""",1',
        'R,"' + '""' * 50_000 + '",' + '"' * 3, ",".join(['"5,000"'] * 5_000),
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string").select("i", F.posexplode(csv_fields(F.col("line"))).alias("at", "raw"))
    got = {}
    for r in df.select("i", "at", csv_value("raw").alias("v")).orderBy("i", "at").collect():
        got.setdefault(r["i"], []).append(r["v"])
    csv.field_size_limit(1_000_000)
    assert got == {i: next(csv.reader([line])) for i, line in enumerate(lines)}


def test_quarantine_report_counts_every_failing_column(spark, data_dir):
    report = UP.upload_quarantine_report(spark, data_dir)
    lines = UP.parsed_uploads(spark, data_dir).quarantine.collect()
    expected = {}
    for r in lines:
        parts = ["field_count"] if r["reason"] == "field_count" else [f"bad_number:{c}" for c in r["reason"].split(":", 1)[1].split(",")]
        for p in parts:
            expected[(r["upload_id"], p)] = expected.get((r["upload_id"], p), 0) + 1
    got = {(r["upload_id"], r["reason"]): r["n_lines"] for r in report.collect()}
    assert got == expected
    assert report.filter(F.col("file_name").isNull()).count() == 0


def test_read_survey_csv_types_and_tokens(spark, tmp_path):
    from creditlens.sources.csv_files import read_survey_csv

    # Made-up CSV file: missing-value tokens, padded text, quoted thousands, a bad number.
    path = tmp_path / "survey.csv"
    path.write_text('Age,daily_sales,business_type\n 40 ,"5,000", retail\nNA,twelve,N/A\n', encoding="utf-8")
    df = read_survey_csv(spark, str(path), numeric=["age", "daily_sales"], rename={"Age": "age"})
    rows = df.orderBy(F.col("age").asc_nulls_last()).collect()
    assert df.columns == ["age", "daily_sales", "business_type"]
    assert (rows[0]["age"], rows[0]["daily_sales"], rows[0]["business_type"]) == (40.0, 5000.0, "retail")
    assert (rows[1]["age"], rows[1]["daily_sales"], rows[1]["business_type"]) == (None, None, None)


def test_csv_files_with_different_column_orders(spark, tmp_path):
    """Made-up files: each has its own column order, one lacks a column."""
    from creditlens.plans.survey import load_survey_csv
    from creditlens.schema import CATEGORICAL_ANSWERS, NUMERIC_ANSWERS

    columns = ["response_id", *NUMERIC_ANSWERS, *CATEGORICAL_ANSWERS, "notes"]
    orders = [columns, columns[::-1], [c for c in columns[5:] + columns[:5]]]
    for i, order in enumerate(orders):
        value = dict.fromkeys(columns, "N/A") | {
            "response_id": str(9007199254740993 + i), "daily_sales": ["5000", '"5,000"', " 4999 "][i], "business_type": ['" Retail\u00a0"', "", "nan"][i], "notes": '"two\r\nlines, ""quoted"""',
        }
        lines = [("\ufeff" if i == 1 else "") + ",".join(order), ",".join(value[c] for c in order)]
        (tmp_path / f"{i}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    got = sorted(load_survey_csv(spark, str(tmp_path)).collect())
    assert [(r.response_id - 9007199254740993, r.daily_sales, r.business_type, r.qualified_status) for r in got] == [(0, 5000, "Retail", 1), (1, 5000, None, 1), (2, 4999, None, 0)]
    assert all(r.notes == 'two\r\nlines, "quoted"' and r.age is None for r in got)

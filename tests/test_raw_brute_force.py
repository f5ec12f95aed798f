"""Raw-line jobs against plain Python over the same lines."""

from __future__ import annotations

import csv
import os
import statistics

import duckdb
import pytest

from meterline import feeds
from meterline.plans import catalog, integrate


def _lines(data_dir: str):
    return duckdb.connect().execute(
        f"SELECT file_path, line_no, line FROM '{data_dir}/trip_lines.parquet' ORDER BY file_path, line_no"
    ).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw(request, data_root):
    d = os.path.join(data_root, request.param)
    lines = _lines(d)
    headers = {f: l for f, n, l in lines if n == 0}
    norm = {f: [x.strip(' "\r').lower() for x in h.split(",")] for f, h in headers.items()}
    data = {}
    for f, n, line in lines:
        t = line[:-1] if line.endswith("\r") else line
        if n > 0 and t != "":
            data[(f, n)] = next(csv.reader([t]))
    return d, lines, headers, norm, data


def test_parse_raw_lines(spark, raw):
    d, _, _, norm, data = raw
    got = {(r.file_path, r.line_no): (list(r.header), list(r.fields))
           for r in catalog.parse_raw_lines(spark, d).collect()}
    assert got == {k: (norm[k[0]], v) for k, v in data.items()}


@pytest.mark.parametrize("feed", feeds.FEEDS)
def test_integrate_matches_plain_mapping(spark, raw, feed):
    d, _, _, norm, data = raw
    mapping = feeds.MAPPINGS[feed]
    zones = {(r.file_path, r.line_no): (r.pickup_zone, r.dropoff_zone)
             for r in integrate.trip_zone_points(spark, d).collect()} if feed in feeds.CAB_FEEDS else {}
    want = {}
    for (f, n), fields in data.items():
        if not f.rsplit("/", 1)[-1].startswith(feed + "_tripdata_"):
            continue
        h = norm[f]
        row = {}
        for target, sources in mapping.items():
            val = None
            for s in sources:
                if isinstance(s, feeds.Derive):
                    if all(p in h for p in s.params):
                        z = zones[(f, n)][0 if target == "pulocationid" else 1]
                        val = None if z is None else str(z)
                        break
                elif s in h:
                    i = len(h) - 1 - h[::-1].index(s)
                    v = fields[i] if i < len(fields) else None
                    val = None if v == "" else v
                    break
            row[target] = val
        want[(f, n)] = row
    got = {(r.source_file, r.line_no): {t: r[t] for t in mapping}
           for r in integrate.integrated(spark, d, feed).collect()}
    assert got == want


def test_header_and_ragged_reports(spark, raw):
    d, lines, headers, norm, data = raw
    rep = {r.file_path: r for r in catalog.header_format_report(spark, d).collect()}
    line1 = {f: l for f, n, l in lines if n == 1}
    for f, h in headers.items():
        names = (h[:-1] if h.endswith("\r") else h).split(",")
        r = rep[f]
        assert r.crlf == h.endswith("\r")
        assert r.quoted == any('"' in x for x in names)
        assert r.padded == any(x != x.strip(" ") for x in names)
        up = any(c.isupper() for x in names for c in x)
        low = any(c.islower() for x in names for c in x)
        assert r.name_case == ("lower" if not up else "upper" if not low else "mixed")
        assert r.repeated_names == len(norm[f]) - len(set(norm[f]))
        l1 = line1.get(f)
        assert r.blank_line_1 == (l1 is not None and (l1[:-1] if l1.endswith("\r") else l1) == "")
    rag = {r.file_path: r for r in catalog.ragged_line_report(spark, d).collect()}
    for f, h in headers.items():
        rows = [(n, v) for (g, n), v in data.items() if g == f]
        hf = len(h.split(","))
        r = rag[f]
        assert (r.header_fields, r.data_lines) == (hf, len(rows))
        assert r.short_lines == sum(len(v) < hf for _, v in rows)
        assert r.long_lines == sum(len(v) > hf for _, v in rows)
        texts = [(l[:-1] if l.endswith("\r") else l) for g, n, l in lines
                 if g == f and n > 0 and (l[:-1] if l.endswith("\r") else l) != ""]
        assert r.quoted_lines == sum('"' in t for t in texts)
        assert r.repeated_lines == len(texts) - len(set(texts))


def test_catalog_describe(spark, raw):
    d = raw[0]
    cat = catalog.catalog(spark, d).collect()
    got = {(r.scope, r.measure, r.stat): r.value for r in catalog.catalog_describe(spark, d).collect()}
    scopes = {"all": cat, **{ds: [c for c in cat if c.dataset == ds] for ds in {c.dataset for c in cat}}}
    for scope, rows in scopes.items():
        for m in ("size_bytes", "num_records"):
            v = sorted(float(r[m]) for r in rows)
            n = len(v)

            def q(p):
                pos = p * (n - 1)
                lo = int(pos)
                hi = min(lo + 1, n - 1)
                return v[lo] + (v[hi] - v[lo]) * (pos - lo)

            want = {"count": float(n), "mean": statistics.fmean(v), "min": v[0], "max": v[-1],
                    "25%": q(0.25), "50%": q(0.5), "75%": q(0.75),
                    "std": statistics.stdev(v) if n > 1 else None}
            for stat, w in want.items():
                g = got[(scope, m, stat)]
                assert (g is None and w is None) or g == pytest.approx(w, rel=1e-9), (scope, m, stat)


def test_unmapped_header_columns(spark, raw):
    d, _, _, norm, _ = raw
    import re

    want = {}
    for f, names in norm.items():
        m = re.search(r"([^/]*)_tripdata_([0-9]{4}-[0-9]{2})[^/]*$", f)
        ds, month = m.group(1), m.group(2)
        used = set(feeds.used_names(feeds.MAPPINGS[ds])) if ds in feeds.MAPPINGS else set()
        for n in set(names) - used:
            files, lo, hi = want.get((ds, n), (0, month, month))
            want[(ds, n)] = (files + 1, min(lo, month), max(hi, month))
    got = {(r.dataset, r.name): (r.files, r.first_month, r.last_month)
           for r in catalog.unmapped_header_columns(spark, d).collect()}
    assert got == want

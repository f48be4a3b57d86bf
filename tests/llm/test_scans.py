"""License scan, benchmark search and URL verdicts against plain Python."""

import re
from hashlib import sha256
from math import ceil

from lakemirror.llm import decontaminate
from lakemirror.llm.decontaminate import find_contamination
from lakemirror.llm.licenses import CONTAINMENT, NOTICES, PHRASES, scan_licenses
from lakemirror.llm.url_filter import fit_urls, judge_urls, labelled_urls
from tests.llm.support import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def test_phrases_and_notices(spark):
    texts = [*odd_texts(), "All rights\nRESERVED.", "general public license, CC-BY; cc by all rights reserved",
             "xcc by", "cc byé", "by cc", "Released under the MIT License.", "released MIT", "cc by " * 40]
    got = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = words(text)
        hits = [(k, label) for phrase, label in PHRASES.items() for k in range(len(w))
                if w[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in hits]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(w), len(hits)), text
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
    assert [got[i].labels for i in (13, 14)] == ["mit", ""]
    assert scan_licenses(documents(spark, texts).limit(0)).count() == 0


def test_wrapped_notices(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files, to deal in it")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that")
    texts = [mit, f"{prose(7, 70)}\n{mit}\n{prose(8, 90)}", bsd, f"{prose(9, 33)}\n\n{bsd}", bsd.replace(" ", "\n"),
             bsd.replace("\n", f"\n{prose(10, 60)}\n")]
    got = {r.doc_id: r.labels for r in scan_licenses(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == ["mit", "mit", "bsd", "bsd", "bsd", ""]


def test_notices_equal_looking_at_every_run(spark):
    mit, bsd = (next(n for n, label in NOTICES.items() if label == x and "hereby" in n or label == x == "bsd") for x in ("mit", "bsd"))
    scattered = " ".join(f"{w} {prose(k, 9)}" for k, w in enumerate(mit.split()))
    texts = [scattered, f"{prose(1, 100)} {mit} {prose(2, 100)}", f"{prose(3, 44)} {mit[:-9]}", f"{prose(4, 7)} {bsd}",
             scattered.replace(" ", "\n", 40), f"{mit} {prose(5, 300)} {bsd}"]
    reach = max(len(n.split()) for n in NOTICES)
    got = {r.doc_id: r.labels for r in scan_licenses(documents(spark, texts), phrases={}).collect()}
    for i, text in enumerate(texts):
        w = words(text)
        runs = [set(w[k:k + 2 * reach]) for k in range(0, len(w), reach)]
        found = {label for n, label in NOTICES.items() for run in runs
                 if len(run & set(n.split())) >= ceil(CONTAINMENT * len(set(n.split())) - 1e-9)}
        assert got[i] == ",".join(sorted(found)), i
    assert [got[i] for i in range(6)] == ["", "mit", "mit", "bsd", "", "bsd,mit"]


def test_large_benchmark_is_searched_for_in_rounds(spark, monkeypatch):
    items = [(str(k), prose(k, 30)) for k in range(12)] + [(None, prose(50, 12)), ("", prose(51, 12)), ("x", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    texts = [*odd_texts(), *(f"{prose(k, 30)} {prose(90 + k, 5)} {' '.join(prose(k + 1, 30).split()[5:20])}" for k in range(12)),
             f"{prose(50, 12)} {prose(51, 12)}"]
    names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "spans", "contaminated", "labels"]
    whole = find_contamination(documents(spark, texts), benchmark).select(names).orderBy("doc_id").collect()
    assert whole[-1].n_items == 2 and whole[-1].n_hit == 24 and whole[8].n_items == 2
    monkeypatch.setattr(decontaminate, "ROUND_BYTES", 900)
    assert find_contamination(documents(spark, texts), benchmark).select(names).orderBy("doc_id").collect() == whole
    assert find_contamination(documents(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert find_contamination(documents(spark, texts).limit(0), benchmark).count() == 0


def test_benchmark_passages(spark):
    item = prose(5, 25)
    part = " ".join(item.split()[3:15])
    texts = [*odd_texts(), f"before {part.upper()}, after", f"({item})", " ".join(item.split()[:9]),
             "tiny item!", part + " gap " + part]
    items = [(1, item), (1, item), (2, "Tiny item"), (3, None), (4, "..."), (10, prose(6, 40))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: r for r in find_contamination(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item_id, q in items:
            q = words(q)
            for k in range(max(1, len(q) - 9) if q else 0):
                window = q[k:k + 10]
                for at in range(len(w)):
                    if w[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item_id))
        row = got[i]
        assert (row.n_words, row.n_hit, row.n_items) == (len(w), len(hit), len(found)), text
        assert row.items_sha256 == sha256(",".join(sorted(found)).encode()).hexdigest()
        assert sum(len(words(text[s.first:s.end])) for s in row.spans) == len(hit)


def test_url_rules_and_model(spark):
    rules = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"))
    cases = {  # url: host, path, rule
        None: ("", "", None), "no scheme": ("", "", None), "http://": ("", "", None),
        "http://A.Example.com/en/x?q=/": ("a.example.com", "/en/x", "example.com/en/"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://x.com": ("x.com", "", None), "http://x.com#/en": ("x.com", "", None),
        "http://casino-bonus.example.org/bet/win": ("casino-bonus.example.org", "/bet/win", None),
        "http://www.library.example.org/novels/catalogue": ("www.library.example.org", "/novels/catalogue", None),
    }
    pages = spark.createDataFrame([(u, "mine") for u in [*cases, *cases]], "url string, verdict string")
    rows = judge_urls(pages, fit_urls(labelled_urls(spark)), rules).collect()
    assert len(rows) == 2 * len(cases)
    for r in rows:
        assert (r.host, r.path, r.rule) == cases[r.url]
        assert r.verdict == (dict(rules)[r.rule] if r.rule else "block" if r.block_score > 0.5 else "allow")
    by_url = {r.url: r.verdict for r in rows}
    assert by_url["http://casino-bonus.example.org/bet/win"] == "block"
    assert by_url["http://www.library.example.org/novels/catalogue"] == "allow"

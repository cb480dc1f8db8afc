"""Operators that read one text at a time, against plain versions of the same rules."""

from __future__ import annotations

import pytest

from actigrid.llm import licenses, quality, secrets


def by_id(df, rows: int) -> dict:
    found = df.collect()
    assert len(found) == rows
    return {row.doc_id: row for row in found}


def test_secrets_beside_words_and_known_secrets(spark):
    # All strings are made up for the test; none opens anything.
    mixed, lower, rest = "qX9vT2mK8pLw3ZrB7nYc5HdG", "xqzvkjwpfgbhqxzjkvwqpzxf", "Zq7Xw9Kv3Tp"
    texts = {f"see com/services/webhooks/incoming/notifications/{mixed}/settings/overview now": mixed, f"client_credential_{lower}": lower, lower: lower,
             f"{rest}/deadbeefdeadbeefdeadbeef": rest}
    harmless = ["org/apache/spark/sql/catalyst/expressions", "to-be-or-not-to-be-it-is-so-we-go", "items/123e4567-e89b-12d3-a456-426614174000/view_all_settings",
                "-" * 40, "2024-01-02-12-34-56-78-90", "12345678901234567890123"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *harmless])], "doc_id long, text string")
    clean = {r.doc_id: r.clean for r in docs.select("doc_id", secrets.redacted(docs).alias("clean")).collect()}
    assert not [t for i, (t, secret) in enumerate(texts.items()) if secret in clean[i]]
    assert clean[0].startswith("see com/services/") and clean[0].endswith("/settings/overview now")
    assert [clean[len(texts) + i] for i in range(len(harmless))] == harmless


def test_frequent_lines_deplete_documents(spark):
    menu = "home news contact imprint search login help terms privacy cookies"
    own = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(60)]
    rows = [(i, f"{menu.upper()} \n{text}", "a") for i, text in enumerate(own)]
    rows += [(100 + i, f"{menu}\nnumber {i}", "a") for i in range(30)]  # little but the menu
    rows += [(200, f"{menu}\nnumber", "b")] + [(300 + i, own[0], "b") for i in range(40)]  # other host; exact copies
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    kept = {r.doc_id: r.kept for r in found}
    assert [i for i, good in sorted(kept.items()) if not good] == list(range(100, 130))
    without_menu = {i: text.split("\n", 1)[1] if source == "a" else text for i, text, source in rows}
    assert {r.doc_id: r.clean_text for r in found} == without_menu


def test_frequent_lines_on_a_large_host(spark):
    menu = "home news contact imprint search login help terms privacy cookies"
    rows = [(i, f"{menu}\nnumber {i}", "a") for i in range(21)]
    rows += [(100 + i, " ".join(f"w{i}x{k}" for k in range(12)), "a") for i in range(2500)] + [(5000 + i, "one text", "a") for i in range(500)]
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("doc_id < 5000")
    assert {r.doc_id for r in found.where("not kept").collect()} == set(range(21))


def test_license_join_equals_comparing_everything(spark):
    notices = [("p", "alpha beta gamma delta epsilon zeta eta theta iota kappa"), ("q", "alpha omega")]
    texts = ["alpha beta gamma delta epsilon zeta eta theta iota", "kappa iota theta eta zeta epsilon delta gamma alpha x y",
             "alpha beta gamma delta epsilon zeta eta theta", "omega\nalpha", "omega, alpha.\nalpha beta", "alpha alpha alpha",
             "x " * 25 + "alpha beta gamma\ndelta epsilon zeta\neta theta iota" + " x" * 25, "omega x alpha", "omega\nx\nalpha"]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "id long, text_key long, text string")
    found = {(r.id, r.label) for r in licenses.matching_passages(docs, notices).collect()}

    def passages(text: str, longest: int) -> list[list[str]]:
        words = licenses.notice_words(text)
        return [*map(licenses.notice_words, text.split("\n")), *(words[i:i + longest] for i in range(len(words)))]

    expected = {(i, label) for i, t in enumerate(texts) for label, notice in notices for words in passages(t, licenses.run_words(notice))
                if len(set(words) & set(notice.split())) >= 0.9 * len(notice.split())}
    assert found == expected and {(3, "q"), (6, "p"), (7, "q")} <= found and not {i for i, _ in found} & {2, 5, 8}


def test_wrapped_notices(spark):
    # Notices as they stand in source files, with filler words made up for the test around them.
    filler = " ".join(f"w{i}\n" for i in range(70))
    texts = {
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a\ncopy of this software and associated",
        "apache": "you may not use this file except in compliance\n * with the License. You may obtain a copy\n * of the License at",
        "gpl": "you can redistribute it and/or modify\nit under the terms of the GNU General\nPublic License as published",
        "": "all was well\nand the rights of way\nwere reserved",
    }
    rows = [(label, around + text + around) for label, text in texts.items() for around in ("", f"\n{filler}\n")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows) and all(row.labels == row.doc_id for row in found)


def test_licences_that_differ_by_one_word(spark):
    notice = "you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published"
    texts = {"gpl": notice.format(""), "lgpl": notice.format("Lesser "), "agpl": notice.format("Affero "),
             "gpl,lgpl": notice.format("") + " by them. " + "word " * 30 + notice.format("Lesser ").replace("\n", " ")}
    found = licenses.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert len(found) == len(texts) and all(row.labels == row.doc_id for row in found)

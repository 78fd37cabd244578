"""Licence phrases against a plain count, and whole notices."""

from __future__ import annotations

import random
import re

from tidewater.llm.license_scan import NOTICES, PHRASES, scan


def test_phrases_equal_a_plain_count(spark, documents):
    pick = random.Random(2)
    parts = ["GNU General", "Public License", "apache", "license", "cc", "BY", "mit license", "cc-by", "é", "gnu general public license", "x"]
    texts = [None, "", "MIT", *[" ".join(pick.choice(parts) for _ in range(pick.randrange(30))) for _ in range(80)]]
    for r in scan(documents(texts)).collect():
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_every_notice_is_found_and_its_words_alone_are_not(spark, documents):
    texts = [f"some code\n/* {text} */ more" for _, text, _ in NOTICES]
    shuffled = [" ".join(sorted(text.split())) for _, text, _ in NOTICES]
    found = {r.doc_id: r for r in scan(documents([*texts, *shuffled])).collect()}
    for i, (label, _, _) in enumerate(NOTICES):
        assert label in found[i].labels.split(",") and found[i].score == 1
        assert found[i + len(texts)].labels == ""


def test_customary_variants_are_found(spark, documents):
    texts = [
        ("isc", "use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
        ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided"),
        ("mit", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation'
                ' files (the "Software"), to deal in the Software without restriction, including'),
        ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted (subject to the limitations"
                " in the disclaimer below) provided that the following conditions are met:"),
        ("lgpl", "modify it under the terms of version 2.1 of the GNU Lesser General Public License as published by the Free Software Foundation;"),
        ("agpl", "under the terms of the GNU Affero General Public License, version 3, as published by the Free Software Foundation"),
        ("mpl", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
        ("unlicense", "This software is free and unencumbered software released into the public domain."),
        ("cc0", "To the extent possible under law, Jane Q. Doe has waived all copyright and related or neighboring rights to Example"),
        ("cc-by", "This article is licensed under the Creative Commons Attribution 4.0 International License"),
        ("cc-by-nc", "Licensed under the CC BY-NC 4.0"), ("cc-by-sa", "Licensed under a CC-BY-SA 4.0"), ("cc-by-nd", "licensed under the CC BY-ND 4.0"),
        # Another licence that begins alike.
        ("", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying"
             " documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"),
    ]
    found = {r.doc_id: r for r in scan(documents([text for _, text in texts])).collect()}
    for i, (label, text) in enumerate(texts):
        assert label in found[i].labels.split(","), (text, found[i].labels, found[i].score)


def test_empty_table(spark, documents):
    assert scan(documents([]).limit(0)).count() == 0

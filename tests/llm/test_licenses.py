"""License notices planted in texts."""

from snapgrade.llm.licenses import TEMPLATES, find_licenses
from tests.llm.texts import ODD, documents, words


def test_every_template_is_found_where_it_is(spark):
    rows = [(k, " ".join(words(30 + k, k) + [text.upper() if k % 2 else text] + words(30, k + 50))) for k, (_, text) in enumerate(TEMPLATES)]
    clean = [(100 + k, " ".join(words(200, k) + ["under", "the", "rights", "of", "the"])) for k in range(20)]
    found = find_licenses(documents(spark, rows + clean + ODD)).collect()
    assert sorted(map(tuple, found)) == [(k, name, 30 + k, 100) for k, (name, _) in enumerate(TEMPLATES)]


def test_changed_adjacent_and_repeated_notices(spark):
    rows = [
        (1, "Released under the MIT License. All rights reserved."),
        (2, "Licensed under the old Apache License, Version 2.0."),
        (3, "Released under the MIT License. " + " ".join(words(40, 3)) + " Released under the MIT License."),
        (4, "All rights waived."),
        (5, "Licensed under some old Apache terms, Version 2.0."),
    ]
    found = find_licenses(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in found) == [
        (1, "MIT", 0), (1, "all-rights-reserved", 5), (2, "Apache-2.0", 0), (3, "MIT", 0), (3, "MIT", 45)]
    assert find_licenses(documents(spark, [])).count() == 0


def test_everyday_wordings(spark):
    header = """# This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU General Public License as published by
        # the Free Software Foundation, either version 3 of the License, or
        # (at your option) any later version."""
    texts = [
        ("MIT", "Licensed under the MIT License."), ("MIT", "released under the MIT License"), ("MIT", "(available under the \u201cMIT License\u201d)"),
        ("Apache-2.0", "Licensed under the Apache License 2.0"), ("GPL-3.0", header), ("GPL-2.0", header.replace("version 3", "version 2")),
        ("MIT", "// SPDX-License-Identifier: MIT")]
    found = find_licenses(documents(spark, [(k, text) for k, (_, text) in enumerate(texts)])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, name) for k, (name, _) in enumerate(texts)]


def test_every_notice_of_a_list_is_found(spark):
    notice = "Released under the MIT License."
    edited = "Licensed under the old Apache License, Version 2.0. Licensed under the Apache License, Version 2.0."
    rows = [(1, " ".join(" ".join([notice, *words(5, k)]) for k in range(100))), (2, " ".join([notice] * 30)), (3, edited),
            (4, "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted")]
    found = find_licenses(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.first_word) for r in found) == [
        *[(1, 10 * k) for k in range(100)], *[(2, 5 * k) for k in range(30)], (3, 0), (3, 8), (4, 0), (4, 3)]

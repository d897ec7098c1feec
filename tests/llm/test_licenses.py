"""License notices in made-up prose, whole and with a changed word."""

import random

import numpy as np

from pricewise.llm.licenses import NOTICES, Search, band_keys, find_templates, license_notices

RNG = random.Random(8)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 9))) for _ in range(3_000)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


def test_notices_are_found_wherever_they_stand(spark):
    rows, wanted = [], set()
    for i in range(240):
        name, notice = RNG.choice(NOTICES)
        if i % 3 == 0 and len(notice.split()) > 45:
            words = notice.split()
            words[len(words) // 2] = "other"
            notice = " ".join(words)
        rows.append((i, f"{prose(RNG.randint(0, 300))} ({notice.upper() if i % 2 else notice}). {prose(RNG.randint(0, 300))}"))
        wanted.add((i, name))
    rows += [(i, prose(400) + " released under the old rule, licensed under the sun") for i in range(300, 350)]
    rows += [(400, None), (401, ""), (402, "MIT License"), (403, NOTICES[0][1]), (403, NOTICES[0][1])]
    rows += [(404, prose(50_000) + " " + NOTICES[2][1] + " " + prose(50_000))]
    wanted |= {(403, NOTICES[0][0]), (404, NOTICES[2][0])}
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as name")
    found = find_templates(docs, license_notices(spark)).collect()
    assert {(r.doc, r.name) for r in found} == wanted and len(found) == len(wanted)
    assert find_templates(docs.limit(0), license_notices(spark)).count() == 0
    assert find_templates(docs, license_notices(spark).limit(0)).count() == 0


def test_reserved_rights_and_versions_of_one_license(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    lines = [
        ("All rights reserved.", {"LicenseRef-All-Rights-Reserved"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0-only"}),
        ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0-only"}),
        (gnu.format(2), {"GPL-2.0-or-later"}), (gnu.format(3), {"GPL-3.0-or-later"}),
        (gnu.format(2) + " " + prose(90) + " " + gnu.format(3), {"GPL-2.0-or-later", "GPL-3.0-or-later"}),
        (gnu.replace("General", "Affero General").format(3), {"AGPL-3.0-or-later"}),
        ("Licensed under CC BY-SA 4.0", {"CC-BY-SA-4.0"}), ("all the rights are reserved", set())]
    docs = spark.createDataFrame([(i, f"{prose(70)} {line} {prose(i)}") for i, (line, _) in enumerate(lines)], "doc_id long, text string")
    found = {(r.doc, r.name) for r in find_templates(docs, license_notices(spark)).collect()}
    assert found == {(i, name) for i, (_, names) in enumerate(lines) for name in names}


def test_notices_at_the_end_of_a_text_share_a_band_as_often_as_promised():
    rng, rule, lost, tries = np.random.default_rng(9), Search(), 0, 20_000
    for _ in range(tries):
        # Only the last window holds the template's one run.
        text = rng.integers(0, 2**64, 4, dtype=np.uint64)
        (_, windows), = band_keys(text, {1: rule.bands(1)})
        (_, template), = band_keys(text[-1:], {1: rule.bands(1)})
        lost += not (windows == template).any()
    assert lost <= 2 * (1 - rule.certainty) * tries

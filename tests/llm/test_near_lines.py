"""Near-duplicate lines against a comparison of all lines with each other."""

import random

from tidewater.llm import line_dedup, line_templates


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for k, y in enumerate(b, 1):
            left, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, left + (x != y))
    return row[-1]


def _changed(rng, line):
    line = list(line)
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(line) + 1)
        line[at:at + rng.randrange(2)] = rng.choice(["", "a", "b", "é", "漢"])
    return "".join(line)


def test_groups_equal_a_comparison_of_all_lines(spark):
    rng = random.Random(11)
    base = ["".join(rng.choice("abcdé漢 ") for _ in range(n)) + "." for n in [1, 2, 2, 4, 8, 12, 17, 18, 19, 20, 21, 25, 40, 90]]
    lines = [_changed(rng, rng.choice(base)) for _ in range(260)]
    # Ids as hashes give them: far apart, negative and equal in their low bits.
    ids = [(-1) ** k * (2 ** 62 - (k << 40)) for k in range(20)]
    places = {(ids[k % 20], k // 20): line for k, line in enumerate(lines)}
    docs = spark.createDataFrame(
        [(i, "\n".join(places[i, n] for n in range(13))) for i in ids], "doc_id long, text string")

    places = {p: line for p, line in places.items() if line.strip()}
    group = {line: line for line in places.values()}

    def find(line):
        while group[line] != line:
            line = group[line]
        return line

    for a in list(group):
        for b in list(group):
            shorter = min(len(a), len(b))
            if distance(a, b) <= (2 if shorter >= 20 else 1 if shorter >= 3 else 0):
                group[find(a)] = find(b)
    first = {}
    for place in sorted(places):
        first.setdefault(find(places[place]), place)
    found = {(r.doc_id, r.line_no): ((r.group_doc_id, r.group_line_no), r.kept)
             for r in line_dedup.duplicate_lines(docs).collect()}
    assert found == {p: (first[find(line)], first[find(line)] == p) for p, line in places.items()}
    assert 20 < len(first) < len(group)


def _groups(lines, near):
    group = {line: line for line in lines}

    def find(line):
        while group[line] != line:
            line = group[line]
        return line

    for a in lines:
        for b in lines:
            if near(a, b):
                group[find(a)] = find(b)
    return {frozenset(x for x in lines if find(x) == root) for root in set(map(find, lines))}


def test_template_lines_are_linked_without_their_pairs(spark):
    def limit(size):
        return 2 if size >= 20 else 1 if size >= 3 else 0

    rng = random.Random(3)
    base = "the river carries stones and sand down to the grey sea below the old mill at night"
    words = base.split()
    lines = set()
    # Another word in each line, and every fifth with a letter more or fewer as well.
    for n in range(400):
        at = n % len(words)
        line = " ".join([*words[:at], "".join(rng.choice("bcdfgklmp") for _ in range(7)), *words[at + 1:]])
        lines.add(line)
        if n % 5 == 0:
            cut = rng.randrange(len(line))
            lines.add(line[:cut] + rng.choice(["", "x"]) + line[cut + 1:])
    lines = sorted(lines)
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    candidates, links = line_templates.template_links(table, limit)
    assert candidates.count() + links.count() < 5 * len(lines)

    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert line_dedup.template_lines(table).count() > 300
    found = {}
    for r in line_dedup.duplicate_lines(docs).collect():
        found.setdefault(r.group_line_no, set()).add(lines[r.line_no])
    assert set(map(frozenset, found.values())) == _groups(
        lines, lambda a, b: line_dedup.within_edits(a, b, 2))
    assert 300 < len(found) < len(lines)


def test_template_links_equal_a_comparison_of_all_lines(spark):
    def limit(size):
        return 2 if size >= 20 else 1 if size >= 3 else 0

    rng = random.Random(8)
    for base in "ab" * 10, "abcabcabdabcabdabcabcab", "abcdefgh" * 4:
        lines = sorted({_changed(rng, _changed(rng, base)) for _ in range(150)})
        table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
        candidates, links = line_templates.template_links(table, limit)

        def near(a, b):
            return distance(a, b) <= limit(min(len(a), len(b)))

        pairs = {(lines[r.a], lines[r.b]) for r in links.collect()}
        assert all(near(a, b) for a, b in pairs)
        pairs |= {(lines[r.a], lines[r.b]) for r in candidates.collect() if near(lines[r.a], lines[r.b])}
        assert _groups(lines, lambda a, b, pairs=pairs: (a, b) in pairs) == _groups(lines, near)

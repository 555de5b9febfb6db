import random
import re

from starmart.llm.line_quality import kept_documents, quality_verdicts

WORD = re.compile("[^ \t-\r]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=5)) for _ in range(n))


def test_counts_equal_plain_python(spark):
    """Made-up texts with repeats, symbols and odd white space."""
    rng = random.Random(3)
    part = sentence(rng, 12)
    texts = [None, "", "\n \n", "# $ a|b\n# $ a|b\n", "é\r\nx\x0bé\r\n", f"{part}\n{part}\n{sentence(rng, 40)}",
             "ha " * 30, f"{part} {part} {part}", sentence(rng, 25), " x\x1cy z", "w" * 40_000,
             "\n".join(sentence(rng, 9) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n_words long")
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    for i, text in enumerate(texts[:-1]):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), i
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed)
    assert got[len(texts) - 1].n_words == 27_000 and got[len(texts) - 1].kept


def removed_by_plain_counting(rows, limit=20):
    """Places of the lines that more than ``limit`` distinct texts of a host have, but for the first one's."""
    def normal(line):
        return " ".join(WORD.findall(re.sub("[1-9]", "0", re.sub("[A-Z]", lambda m: m.group().lower(), line))))
    holders = {}
    for key, text, host in rows:
        for line in text.split("\n"):
            first = holders.setdefault((host, normal(line)), {})
            first[text] = min(key, first.get(text, key))
    out = {}
    for key, text, host in rows:
        found = ((i, holders[host, normal(line)]) for i, line in enumerate(text.split("\n")) if normal(line))
        out[key] = [i for i, first in found if len(first) > limit and min(first, key=first.get) != text]
    return out


def test_lines_of_many_documents_go(spark):
    """Made-up pages: menus at any place, look-alike pages through a long menu, edited and exact copies."""
    rng = random.Random(5)
    menu, long_menu = ([sentence(rng, 6).replace("é", "e") for _ in range(n)] for n in (5, 30))
    rows = []
    for i in range(45):
        own = [sentence(rng, 15) for _ in range(4)]
        at = (0, 2, 4)[i % 3]
        rows.append((i, "\n".join(own[:at] + (menu if i % 2 else [m.upper() for m in menu]) + own[at:]), "menus"))
    rows += [(100 + i, "\n".join([sentence(rng, 20), *long_menu, sentence(rng, 5)]), "alike") for i in range(40)]
    edited = [sentence(rng, 40).split() for _ in range(5)]
    for i in range(60):
        copy = [list(x) for x in edited]
        copy[i % 5][rng.randrange(40)] = f"e{chr(97 + i % 26)}{chr(97 + i // 26)}"
        rows.append((260 - i, "\n".join(map(" ".join, copy)), "copies"))
    copied = "\n".join([sentence(rng, 50), menu[2], sentence(rng, 50)])
    rows += [(300 + i, copied, "menus") for i in range(150)]
    rows += [(500 + i, f"{sentence(rng, 30)}\n{menu[0]}", None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    expected = removed_by_plain_counting(rows)
    for key, text, _ in rows:
        lost = sum(len(WORD.findall(text.split("\n")[i])) for i in expected[key])
        assert (got[key].removed_lines or [], got[key].removed_words) == (expected[key], lost), key
        assert got[key].kept == (100 * lost < 67 * got[key].n_words)
    assert all(got[i].kept for i in range(45)) and all(got[300 + i].kept for i in range(150))
    assert [i for i in range(100, 140) if got[i].kept] == [100]
    assert any(got[i].kept for i in range(201, 261))

    texts = {r.doc_id: r.text for r in kept_documents(docs).collect()}
    assert texts == {key: "\n".join(line for i, line in enumerate(text.split("\n")) if i not in expected[key])
                     for key, text, _ in rows if got[key].kept}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, None, None)],
                                 "doc_id long, text string, source string")
    assert sorted((str(r.doc_id), r.n_words, r.kept) for r in quality_verdicts(docs).collect()) == \
        [("1", 2, False), ("1", 2, False), ("None", 0, False)]
    assert quality_verdicts(docs.limit(0)).collect() == []

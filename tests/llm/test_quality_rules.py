import random
import re

from pyspark.sql import functions as F

from fleetscope.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def made_up_texts():
    rng = random.Random(8)
    texts = [None, "", " ", "\n", "a", "a\n", "\na\na\na \n\n", "é\U0001f600\xa0b |#|", "a b c d e a b c d e", "a a a a a a a", "x\r\ny\r\ny\r\n"]
    for _ in range(150):
        texts.append("".join(rng.choice(["aa", "b", "é", " ", " ", "\n", "\t", "#", "b c aa b b "]) for _ in range(rng.randint(1, 80))))
    return texts + ["word other " * 300]


def test_measures_match_a_plain_reading(documents):
    texts = made_up_texts()
    docs = documents(*enumerate(texts), (0, None)).withColumns({"n_words": F.lit("clash"), "host": F.lit(1), "id": F.lit(1)})
    found = quality_rules.apply_quality_rules(docs).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        want = plain_measures(texts[r.doc_id])
        assert tuple(r[m] for m in quality_rules.MEASURES) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.kept == (not r.base_failed) and r.host is None


def test_a_bad_host_takes_its_good_documents_along(documents):
    rng = random.Random(1)
    good = lambda: " ".join(f"w{rng.random()}" for _ in range(30))
    rows = [(i, good() if i % 20 else "short", None, f"https://www.Site{i % 10}.org/page/{i}") for i in range(400)]
    rows += [(1000 + i, "short" if i % 10 else good(), None, f"http://junk.example:80/{i}") for i in range(100)]
    rows += [(2000, "short", None, "new.example"), (2001, good(), None, "other.example")]
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents(*rows)).collect()}
    assert all(found[i].kept == bool(i % 20) for i in range(400))
    assert {found[i].host for i in range(400)} == {f"site{i}.org" for i in range(10)}
    assert not any(found[1000 + i].kept for i in range(100)) and found[1000].host == "junk.example"
    assert found[2001].kept and 0 < found[2001].host_rate < found[2000].host_rate < 1  # one page decides little


def test_one_large_bad_host_does_not_condemn_small_good_ones(documents):
    good = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    rows = [(i, "short", None, "https://junk.example/") for i in range(2000)] + [(2000, good(2000), None, "https://junk.example/")]
    rows += [(3000 + i, good(i), None, f"https://site{i // 5}.org/") for i in range(250)]
    assert sorted(r.doc_id for r in quality_rules.apply_quality_rules(documents(*rows)).where("kept").collect()) == list(range(3000, 3250))


def test_very_long_text(documents):
    text = " ".join(f"w{i}" for i in range(400_000)) + "\nsame line\nsame line"
    found = quality_rules.apply_quality_rules(documents((1, text))).first()
    assert (found.n_words, found.n_dup_lines, found.n_repeat_words, found.kept) == (400_004, 1, 0, True)


def test_empty_table(documents):
    assert quality_rules.apply_quality_rules(documents((1, "x")).limit(0)).count() == 0

import random
import re
import zlib

from pyspark.sql import functions as F

from tests.llm.rows import CLASHING, DOCUMENTS, ODD_TEXTS, clashing, documents, prose, rows_of
from voltstar.llm.language_id import identify_language, train_language_model
from voltstar.llm.near_dedup import group_near_duplicates
from voltstar.llm.passage_dedup import SKETCH_ROWS, crowded_columns, remove_repeated_passages, sketch_column
from voltstar.llm.secret_scan import find_secrets, mask_documents, scan_secrets

SPACE = " \t\n\v\f\r"


def words_of(text):
    return re.findall(f"[^{SPACE}]+", text or "")


def without_passages(texts, window):
    first, out = {}, []
    for i, text in enumerate(texts):
        words = words_of(text)
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at : at + window]), i)
    for i, text in enumerate(texts):
        words = words_of(text)
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    return out


def test_repeated_passages(spark):
    shared, long = prose(1, 60), prose(2, 400)
    texts = [long, f"{prose(3, 30)} {shared}\n{prose(4, 20)}", f"{shared} {prose(5, 10)} {shared}", long, prose(6, 49), prose(6, 49), long.replace(" ", "\n\t", 9), "again and " * 200, "again and " * 90, *ODD_TEXTS]
    got = rows_of(remove_repeated_passages(clashing(spark, texts)))
    assert got == sorted(without_passages(texts, 50), key=repr)


def test_passages_keep_their_layout_and_other_columns(spark):
    shared = prose(1, 50)
    texts = [shared, f"one\n {shared}\n two\t three "]
    got = remove_repeated_passages(clashing(spark, texts), layout=True, carry=["id", "n_words"]).orderBy("doc_id").collect()
    assert [r["kept"] for r in got] == [shared, "one\n two\t three "]
    assert got[1]["carried"].asDict() == {"id": "x", "n_words": "y"} and got[1]["n_words"] == 53


def test_passages_of_repeated_and_missing_ids(spark):
    text = prose(1, 80)
    rows = [(5, text), (5, text), (None, text), (3, prose(2, 60))]
    got = remove_repeated_passages(spark.createDataFrame([(i, t, "", "", 0) for i, t in rows], CLASHING))
    assert rows_of(got.select("doc_id", "n_removed")) == sorted([(5, 0), (5, 0), (None, 80), (3, 0)], key=repr)
    assert remove_repeated_passages(spark.createDataFrame([], CLASHING)).count() == 0


def test_the_window_sketch_never_counts_too_low(spark):
    pick = random.Random(3)
    cells = [(pick.randrange(1 << 40), pick.choice([1, 1, 1, 2, 9])) for _ in range(3000)]
    rows = spark.createDataFrame([(cell,) for cell, n in cells for _ in range(n)], "cell long").repartition(7)
    often = {cell for cell, n in cells if n > 1}
    for width, most in ((1 << 16, 300), (16, 3000)):  # also one that is far too narrow
        columns = F.array(*(sketch_column(F.col("cell"), row, width) for row in range(SKETCH_ROWS)))
        crowded = {tuple(r) for r in crowded_columns(rows, width).collect()}
        found = {r["cell"] for r in rows.select("cell", columns.alias("at")).distinct().collect() if all((row, at) in crowded for row, at in enumerate(r["at"]))}
        assert often <= found and len(found - often) <= most


def near_groups(texts, shingle, percent):
    sets = []
    for text in texts:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_near_duplicates(spark):
    base = prose(1, 300).split()
    chain = [" ".join(base[:i] + [f"new{j}" for j in range(i)] + base[2 * i :]) for i in range(0, 60, 6)]  # neighbours are close, the ends are not
    texts = [prose(9, 100), *chain, chain[0].upper(), prose(9, 100), "Two words", "two  WORDS", "one", "One", *ODD_TEXTS]
    for shingle in (2, 5):
        assert rows_of(group_near_duplicates(clashing(spark, texts), shingle=shingle)) == sorted(near_groups(texts, shingle, 80), key=repr)


def test_near_copies_at_all_distances(spark):
    pick = random.Random(7)
    base = prose(1, 250).split()
    texts = []
    for i in range(60):  # from near the base text to well beyond the threshold
        texts.append(" ".join(f"new{i}x{at}" if pick.random() < i / 400 else word for at, word in enumerate(base)))
    assert rows_of(group_near_duplicates(clashing(spark, texts), shingle=2)) == sorted(near_groups(texts, 2, 80), key=repr)


def test_templated_pages_around_the_threshold(spark):
    """Made-up pages of one template with so many words of their own that some are linked and some aren't."""
    template, pick, texts = prose(8, 60).split(), random.Random(8), []
    for i in range(700):
        words = template[: pick.choice([48, 60])] + [f"own{i}x{j}" for j in range(pick.randrange(4, 9))]
        texts.append(" ".join(words))
    got = group_near_duplicates(documents(spark, texts), shingle=2, percent=80)
    assert rows_of(got) == sorted(near_groups(texts, 2, 80), key=repr)


def test_near_duplicates_of_odd_tables(spark):
    text = prose(1, 50)
    rows = [(5, text), (5, text), (None, text), (7, text)]
    got = group_near_duplicates(spark.createDataFrame([(i, t, "", "", 0) for i, t in rows], CLASHING))
    assert rows_of(got.select("doc_id", "component_id", "kept")) == sorted([(5, 5, True), (5, 5, True), (None, None, True), (7, 5, False)], key=repr)
    assert group_near_duplicates(spark.createDataFrame([], CLASHING)).count() == 0


def test_languages(spark):
    letters = {"aa": "abcde", "bb": "vwxyz"}
    texts = [(prose(i, 30).translate(str.maketrans("aeiou", letters[lang])), lang) for i in range(120) for lang in letters]
    docs = documents(spark, *map(list, zip(*texts)))
    model = train_language_model(docs.where("doc_id % 5 <> 0"))
    got = identify_language(docs.where("doc_id % 5 = 0"), model).join(docs, "doc_id").collect()
    assert len(got) == 48 and all(r["lang_pred"] == r["lang"] and 0.5 < r["score"] < 1 for r in got)
    odd = identify_language(clashing(spark, [None, "", "12 ?!", "½ ② Ⅷ ² ٣", "vwv", "bad " * 500_000]), model, carry=["text", "id"])
    odd = odd.orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd] == ["und", "und", "und", "und", "bb", "aa"]
    assert odd[4]["carried"].asDict() == {"text": "vwv", "id": "x"}
    assert identify_language(spark.createDataFrame([], CLASHING), model).count() == 0
    assert (model.weights == 0).mean() > 0.5


def test_language_without_labels(spark):
    model = train_language_model(spark.createDataFrame([], DOCUMENTS))
    assert rows_of(identify_language(documents(spark, ["some text"]), model)) == [(0, "und", 0.0)]


def base62(n):
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    return "".join(digits[n // 62**i % 62] for i in range(5, -1, -1))


# All credentials below are made up; the wallet key is a published test vector.
BODY = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
TOKEN = f"ghp_{BODY}{base62(zlib.crc32(BODY.encode()))}"
WALLET = "xprv9s21ZrQH143K3QTDL4LXw2F7HEK3wJUD2nW2nRk4stbPy6cq3jPPqjiChkVvvNKmPGJxWUtg6LnF5kejMRNNU3TGtRBeJgk33yuGBxrMPHi"


def test_secrets():
    assert find_secrets(f"é {TOKEN} x") == [(2, 42, "github")]
    assert find_secrets(f"ghp_{BODY}000000") == []
    assert find_secrets(WALLET) == [(0, 111, "wallet")] and find_secrets(WALLET[:-1] + "j") == []
    assert find_secrets('é PassWd" := x, Api_Key = "abcdefghijkl"') == [(16, 39, "assign")]
    assert find_secrets("token: password: abcdefghijklmnop") == []  # the first match takes the second keyword
    assert find_secrets("paſsword=abcdefghijklmnop") == []
    assert find_secrets("AKIAABCDEFGHIJKLMN AKIASHORT 0123456789abcdef0") == [(0, 18, "access"), (29, 46, "hex")]


def test_secret_scan_and_mask(spark):
    texts = [*ODD_TEXTS, f"a {TOKEN} b secret=abcdefghijkl c"]
    got = {r["doc_id"]: r["spans"] for r in scan_secrets(clashing(spark, texts)).collect()}
    assert [len(got[i]) for i in range(len(texts))] == [0] * len(ODD_TEXTS) + [2]
    masked = mask_documents(clashing(spark, texts))
    assert masked.columns == CLASHING.names
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == [*ODD_TEXTS, "a [secret] b [secret] c"]

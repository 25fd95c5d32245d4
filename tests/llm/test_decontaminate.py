import contextlib
import io
import re

from reelhouse.llm import decontaminate

ITEM = "Then Maria bought 12 apples for 3 dollars each and gave Maria a bag of 12 pears before walking 5 km home."
OTHER = ITEM.replace("Maria", "Jonas").replace("12", "40").replace("5 km", "7 miles")


def test_changed_values_are_found_and_chance_is_not(spark):
    texts = {1: f"Some words before. {ITEM} And after.", 2: f"Quite another start. {OTHER}", 3: None, 4: "",
             5: "Nothing of the kind is said here, only that apples and pears are cheap.", 6: ITEM[:50],
             7: ITEM.upper().lower() + " " + "more words " * 500}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "x")],
                                 "doc_id long, text string, windows string")
    items = spark.createDataFrame([(9, ITEM, 1), (9, ITEM, 1), (8, None, 1), (7, "too short", 1)],
                                  "item_id long, text string, at int")
    got = decontaminate.find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 9), (2, 9), (7, 9)}
    assert len(got) == len({r.doc_id for r in got})
    kept = decontaminate.drop_leaks(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(texts) - {r.doc_id for r in got}
    assert decontaminate.find_leaks(docs.limit(0), items).count() == 0
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_inconsistent_slots_do_not_match(spark):
    item = "for Anna and Bert we took Anna to Carl and Bert to Anna while Carl met Bert with Anna"
    names = iter(["Uwe", "Eva", "Ida", "Leo", "Ben", "Tom", "Kim", "Pia", "Ute", "Jan"])
    other = " ".join(next(names) if w[0].isupper() else w for w in item.split())
    same = item.replace("Anna", "Uwe").replace("Bert", "Eva").replace("Carl", "Ida")
    docs = spark.createDataFrame([(1, other), (2, same)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.find_leaks(docs, items).collect()] == [2]


def test_copies_in_other_case_and_short_ones_are_found(spark):
    short = "What is the capital city of Australia?"
    docs = spark.createDataFrame([(1, f"Start here. {ITEM.upper()} THE END"), (2, f"so {ITEM.lower()}"),
                                  (3, f"Quiz of the week\n{short} Write it down."), (4, "What is the capital of a firm?")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (2, short)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()} == {(1, 1), (2, 1), (3, 2)}


def test_rewritten_values_names_and_short_items(spark):
    item = "In spring the club from New York walked 5 km each day and paid 3 dollars for every guide it met in New York."
    texts = {1: item.replace("5 km", "7km").replace("3 dollars", "$4"), 2: item.replace("New York", "Paris"),
             3: item.replace("New York", "Rio de Janeiro".title()), 4: "so we asked: Who wrote Hamlet? and left", 5: "who wrote it",
             6: "He ran 10 km."}
    docs = spark.createDataFrame([*texts.items(), (None, f"Before. {item}"), (None, "Some clean words of no use to anyone.")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "Who wrote Hamlet?"), (3, "he ran")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (None, 1), (4, 2)}
    assert {(r.doc_id, r.text[:4]) for r in decontaminate.drop_leaks(docs, items).collect()} == {
        (5, "who "), (6, "He r"), (None, "Some")}


def test_windows_of_many_items_bring_up_few_candidates(spark):
    # A made-up benchmark whose items all begin with the same long instruction.
    start = "Read the text below with care and choose the one answer that fits it best, then give your reason."
    words = [f"{a}{b}" for a in "kel mar tos vin wod zup bir fen".split() for b in "an el ik or us".split()]
    item = lambda i: " ".join(words[(i * 7 + k * (i % 5 + 1)) % 40] for k in range(25 + i % 3))
    items = [(i, f"{start} {item(i)}") for i in range(40)]
    sums = [(100 + i, f"How many apples are left if Anna has {i + 30} apples and gives {i} apples to her brother today?") for i in range(50)]
    docs = [(1, f"{start} But no question follows."), (2, items[7][1]), (3, sums[9][1])]
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(items + sums, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(2, 7), (3, 100)}


def test_only_keys_of_documents_are_broadcast(spark):
    """What is found grows with the documents: a broadcast of it would not fit the driver."""
    docs = spark.createDataFrame([(i, f"Some words before. {ITEM}") for i in range(3)], "doc_id long, text string")
    items = spark.createDataFrame([(9, ITEM)], "item_id long, text string")
    leaks = decontaminate.find_leaks(docs, items)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        leaks.explain("formatted")
    sent = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    assert sent and not any("runs#" in columns for columns in sent)
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(0, 9), (1, 9), (2, 9)}


def test_a_name_of_very_many_words(spark):
    """Lists of names and texts in capitals are one long name each."""
    docs = spark.createDataFrame([(1, "so " + "Anna Bert " * 50_000 + f"Carl. {ITEM}"), (2, "see " + ITEM.upper() + " LOUD" * 50_000)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()} == {(1, 1), (2, 1)}

"""Surrogates keep kind, format and coreference. All addresses, numbers and people here are made up for the test."""

import re

from ordermart.llm.surrogates import replace_personal_data

PLAIN = ["", "version 4.0. of 12/05/2024", "order 1234567812345678 shipped", "1.2.3.4.5", "300.1.2.3", "a @ b", "x" * 50_000]


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "names int, text string")
    return [r.text for r in sorted(replace_personal_data(docs, key).collect(), key=lambda r: r.names)]


def test_clean_texts_stay(spark):
    assert replaced(spark, [None, *PLAIN]) == [None, *PLAIN]


def luhn(text):
    digits = [int(c) for c in re.sub(r"\D", "", text)][::-1]
    return sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])


def test_kind_format_and_coreference(spark):
    text = ("Ann.34@mail7.example.com, +1 (017) 555-7713; 97.51.17.173! 4539 1488 0343 6467 4539148803436467 "
            "017-555-7713 078-05-1120 ann.34@mail7.example.com")
    new, again, other = replaced(spark, [text, f"x {text}"]) + replaced(spark, [text], "another key")
    assert again == f"x {new}" and other != new and len(new) == len(text)
    form = re.compile(r"(\w+\.\d\d@\w+\d\.\w+\.com), \+1 \((\d{3})\) (\d{3}-\d{4}); ([\d.]+)! ([\d ]{19}) (\d{16}) "
                      r"(\d{3}-\d{3}-\d{4}) (\d{3}-\d\d-\d{4}) (\S+)")
    mail, area, local, ip, card, same_card, phone, _, same_mail = form.fullmatch(new).groups()
    assert mail[0].isupper() and mail.lower() == same_mail
    assert phone == f"{area}-{local}" and card.replace(" ", "") == same_card and luhn(card) % 10 == 0
    assert all(0 <= int(octet) < 256 for octet in ip.split("."))
    assert not set(re.split("[ ,;!]+", text)) & set(re.split("[ ,;!]+", new)) - {"+1"}


def test_no_two_entities_meet(spark):
    ips = [f"{a}.{b}.7.9" for a in range(10, 60) for b in range(10, 60)]
    mails = [f"a{n}@b{m}.example.org" for n in range(50) for m in range(10)]
    new = replaced(spark, [" ".join(ips), " ".join(mails)])
    assert len(set(new[0].split())) == len(ips) and len(set(new[1].split())) == len(mails)


def test_names_keep_gender_and_later_mentions(spark):
    new = replaced(spark, ["Mrs. Anna Miller met Herr Karl Öztürk. Miller spoke; Millers did not."])[0]
    found = re.fullmatch(r"Mrs\. (\w+) (\w+) met Herr (\w+) (\w+)\. (\w+) spoke; Millers did not\.", new)
    from ordermart.llm.surrogates import MEN, WOMEN
    assert found[1] in WOMEN and found[1] != "Anna" and found[3] in MEN and found[3] != "Karl"
    assert found[2] == found[5] != "Miller" and found[4] != "Öztürk" and found[4][0] in "ÀÁÂÃÄÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ"


def test_short_names_never_stay(spark):
    names = ["Li", "Wu", "Bo", "Ek", "Øe", "Ng", "Çñ", "Yi", "Ax", "Ömer", "Łoś", "Šik"]
    for key in ("k", "l", "m"):
        new = [text[4:] for text in replaced(spark, [f"Mr. {name}" for name in names], key)]
        assert not [n for n, old in zip(new, names) if n.strip() == old] and len(set(new)) == len(names)


def test_no_given_name_and_no_number_stays(spark):
    from ordermart.llm.surrogates import MEN, WOMEN
    given = WOMEN + MEN
    new = [text.split()[1] for text in replaced(spark, [f"Ms. {name}" for name in given])]
    assert sorted(new) == sorted(given) and not any(map(str.__eq__, new, given))
    ids = [f"{n:03d}-1{n % 10}-{n * 7 % 10000:04d}" for n in range(1000)]
    new = replaced(spark, [" ".join(ids)])[0].split()
    assert len(set(new)) == len(ids) and not any(map(str.__eq__, new, ids))


def test_key_is_not_in_the_plan(spark):
    docs = replace_personal_data(spark.createDataFrame([("a1@b.org",)], "text string"), "a key for the test")
    docs.collect()
    assert "a key for the test" not in docs._jdf.queryExecution().toString()


def test_phone_formats(spark):
    phones = ["+33 1 42 68 53 00", "01 42 68 53 00", "01.42.68.53.00", "+33 (0)1 42 68 53 00", "415.555.2671", "415 555 2671",
              "1-415-555-2671", "+1 415-555-2671", "020 7946 0958", "+44 20 7946 0958", "0170 1234567"]
    new = replaced(spark, [f"Call {phone}." for phone in phones])
    for phone, text in zip(phones, new):
        assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"Call {phone}.") and phone not in text
    digits = [re.sub(r"\D", "", text) for text in new]
    assert len({d[-9:] for d in digits[:4]}) == len({d[-10:] for d in digits[4:8]}) == len({d[-10:] for d in digits[8:10]}) == 1
    numbers = ["on 05.12.2024 10:30", "1 234 567 890", "12 345 678", "pages 100 200 300", "3.1415 926 5358"]
    assert replaced(spark, numbers) == numbers


def test_names_without_title(spark):
    new = replaced(spark, ["Anna Miller left. Miller, not Anna, paid.", "Anna left with Miller.", "Emma And The Fox. The end."])
    found = re.fullmatch(r"(\w+) (\w+) left\. (\w+), not (\w+), paid\.", new[0])
    assert found[1] == found[4] != "Anna" and found[2] == found[3] != "Miller"
    assert new[1:] == ["Anna left with Miller.", "Emma And The Fox. The end."]


def test_empty_table_and_repeated_rows(spark):
    assert replaced(spark, []) == []
    assert len(set(replaced(spark, ["a1@b.org"] * 3))) == 1

"""Column expressions and per-record helpers against hand-worked values."""

from pyspark.sql import functions as F

from recordmill.functions import jsonrec, xmlrec
from recordmill.functions.identity import key_text, sha256_hex
from recordmill.functions.names import normalize_field_name, resolve_aliases
from recordmill.functions.text import cap_length, clean_text
from recordmill.sources.csv import delimiter_of, split_fields, unquote


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_clean_text(spark):
    assert one(spark, clean_text(F.col("v")), "a\x00b\t\nc") == "ab c"
    assert one(spark, clean_text(F.col("v")), None) == ""
    twice = one(spark, clean_text(clean_text(F.col("v"))), " x  y\x7f ")
    assert twice == "x y"


def test_cap_length_truncates_before_strip(spark):
    v = "a" * 9998 + "   b"
    out = one(spark, cap_length(F.col("v")), v)
    assert out == "a" * 9998
    assert one(spark, cap_length(F.col("v")), None) == ""


def test_normalize_field_name(spark):
    assert one(spark, normalize_field_name(F.col("v")), " E-Mail  Address! ") == "e_mail_address"
    assert one(spark, normalize_field_name(normalize_field_name(F.col("v"))), "Héllo  Wörld") == "héllo_wörld"


def test_aliases_first_wins(spark):
    df = spark.createDataFrame([(["phone_number", "mobile", "fname", "email_address", "e_mail"],)], "f array<string>")
    assert df.select(resolve_aliases(F.col("f"))).first()[0] == ["phone", "mobile", "first_name", "email", "e_mail"]


def test_golden_keys(spark):
    df = spark.createDataFrame([({"name": "john doe", "email": "john@example.com", "phone": "9991112222",
                                  "dob": "1998-05-10"},)], "m map<string,string>")
    k = df.select(sha256_hex(key_text(F.array(*[F.lit(x) for x in ["dob", "phone", "email", "name"]]),
                                      F.col("m")))).first()[0]
    assert k == "c0d1baa9fe8cad17eb14572336eead4e96f0f56a35c9c46d764fb6e168cddc92"
    none = df.select(sha256_hex(key_text(F.array().cast("array<string>"), F.col("m")))).first()[0]
    assert none == "5383f79bd56d6f84738075fca2996d3da98050a0775b0cd1a0510817e78f8489"


def test_empty_value_keeps_slot_but_absent_field_does_not(spark):
    df = spark.createDataFrame([({"name": "a", "phone": ""},)], "m map<string,string>")
    with_slot = df.select(key_text(F.array(F.lit("name"), F.lit("phone")), F.col("m"))).first()[0]
    without = df.select(key_text(F.array(F.lit("name")), F.col("m"))).first()[0]
    assert with_slot == "a||" and without == "a"


def test_csv_split_and_delimiter(spark):
    df = spark.createDataFrame([('a,"b, c",,"d ""q"""',), ("x;y;z,w",), ("p\tq",)], "t string")
    rows = df.select(F.transform(split_fields(F.col("t"), delimiter_of(F.col("t"))), unquote).alias("f"),
                     delimiter_of(F.col("t")).alias("d")).collect()
    assert rows[0]["f"] == ["a", "b, c", "", 'd "q"'] and rows[0]["d"] == ","
    assert rows[1]["d"] == ";" and rows[1]["f"] == ["x", "y", "z,w"]
    assert rows[2]["d"] == "\t"


def test_flatten_and_stringify():
    v = jsonrec.loads('{"user":{"name":"A","contact":{"email":"e"}},"o":[{"k":1},{"k":2}],"t":[],"n":9991112222,'
                      '"f":1.50,"z":null,"b":true,"e":{}}')
    flat = jsonrec.flatten(v)
    assert flat == {"user_name": "A", "user_contact_email": "e", "o_k": "1", "t": "", "n": "9991112222",
                    "f": "1.50", "z": "", "b": "true"}
    top = jsonrec.stringify(v)
    assert top["user"] == '{"name":"A","contact":{"email":"e"}}' and top["t"] == "[]" and top["e"] == "{}"


def test_json_kinds():
    assert jsonrec.parse_record('{"a": 1')[0] == "invalid"
    assert jsonrec.parse_record('{"a": 1} x')[0] == "invalid"
    assert jsonrec.parse_record("[1]")[0] == "array"
    assert jsonrec.parse_record("NaN")[0] == "invalid"
    assert jsonrec.parse_record('{"a": 1, "a": 2}')[1] == [{"field": "a", "value": "2"}]


def test_xml_fragment():
    ok, tag, leaf, fields = xmlrec.parse_fragment('<p id="1"><n>A</n><c><e>x</e></c><t>1</t><t>2</t></p>')
    assert ok and tag == "p" and not leaf
    assert [tuple(f.values()) for f in fields] == [("n", "A"), ("e", "x"), ("t", "1"), ("t", "2")]
    assert xmlrec.parse_fragment("<p><n>A</p>")[0] is False

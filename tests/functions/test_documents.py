import json

from pyspark.sql.functions import lit, parse_json

from tapewright.functions import documents


def test_rejection_reason_returns_first_matching_reason(applied):
    # The invalid JSON below is intentional.
    texts_by_reason = {
        None: [
            "{}",
            ' \n{"a": "NaN"}\t',
            '{"a": 1, "A": 2}',
            '{"a": {"b": 1}, "c": {"b": 1}}',
            '{"a": 1e999}',
        ],
        "empty": [None, "", "   "],
        "malformed": [
            "\t",
            '{"a":',
            '{"a": NaN}',
            "{'a': 1}",
            '{"a": 01}',
            "{} {}",
            "{},1]",
            '{"a": 1, "a": 2',
        ],
        "not_object": ["[]", '"text"', "1.5", "true", "null", '[{"a": 1, "a": 2}]'],
        "repeated_key": [
            '{"a": 1, "a": 1}',
            '{"a": [{"b": 1, "b": 2}]}',
            r'{"a": 1, "\u0061": 2}',
        ],
    }
    expected = {
        text: reason for reason, texts in texts_by_reason.items() for text in texts
    }
    assert applied(documents.rejection_reason, expected) == expected


def test_extract_json_text_is_case_sensitive_and_distinguishes_null_from_null_string(
    applied,
):
    expected = {
        '{"a": {"b": " Zo\\u00eb "}}': " Zoë ",
        '{"a": {"b": [1, 2]}}': "[1,2]",
        '{"a": {"b": "null"}}': "null",
        '{"a": {"b": null}}': None,
        '{"a": {"B": 1}}': None,
        '{"a": null}': None,
    }
    assert (
        applied(lambda text: documents.extract_json_text(text, "a.b"), expected)
        == expected
    )


def test_has_key_matches_only_top_level_keys(applied):
    expected = {
        '{"key": null}': True,
        r'{"\u006bey": 1}': True,
        '{"Key": 1}': False,
        '{"a": "key"}': False,
        '{"a": {"key": 1}}': False,
        '["key"]': False,
    }
    assert applied(lambda text: documents.has_key(text, "key"), expected) == expected


def test_set_json_field_adds_or_replaces_field_and_preserves_others(applied):
    texts = [
        "{}",
        "{ }\n",
        '{"a": null, "b": "}"}',
        '{"k": "old", "a": null, "b": {"k": [1.5]}}',
        '{"k": null}',
    ]
    results = applied(lambda text: documents.set_json_field(text, "k", lit("7")), texts)
    for text, result in results.items():
        assert json.loads(result) == json.loads(text) | {"k": 7}
    assert all(applied(documents.is_json_object, set(results.values())).values())


def test_set_json_field_preserves_formatting_when_adding(applied):
    text = '{"price":1.50,  "size":1e3}'
    result = applied(
        lambda document: documents.set_json_field(document, "k", lit("7")), [text]
    )
    assert result == {text: '{"price":1.50,  "size":1e3, "k": 7}'}


def test_set_json_field_preserves_other_fields_verbatim_when_replacing(applied):
    other_fields = r'"long":0.12345678901234567890123456789012345678901, "huge" : 1e999,"in":{"k":[1,2]},"text":"\",\"k\":}"'
    texts = [
        f'{{"k": {{"a": 1, "b": "]"}},{other_fields}}}',
        f' {{{other_fields}, "\\u006b": null}}\n',
    ]
    results = applied(
        lambda document: documents.set_json_field(document, "k", lit("7")), texts
    )
    assert set(results.values()) == {f'{{{other_fields}, "k": 7}}'}


def test_json_type(applied):
    expected = {
        '"1"': "string",
        "1": "number",
        "1.5e9": "number",
        "false": "boolean",
        "null": "null",
    }
    expected |= {"[]": "array", '{"a": [1]}': "object", None: None}
    assert (
        applied(lambda text: documents.json_type(parse_json(text)), expected)
        == expected
    )

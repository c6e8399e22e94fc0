from hashlib import md5

from pyspark.sql.functions import lit

from tapewright.functions.keys import NULL_PLACEHOLDER, surrogate_key


def test_surrogate_key_is_md5_of_concatenated_columns(applied):
    hash_inputs = {
        "AAA": "AAA-7",
        "Ünï": "Ünï-7",
        "": "-7",
        None: f"{NULL_PLACEHOLDER}-7",
    }
    expected = {
        value: md5(text.encode()).hexdigest() for value, text in hash_inputs.items()
    }
    assert (
        applied(lambda column: surrogate_key(column, lit(7)), hash_inputs) == expected
    )

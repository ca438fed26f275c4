import pytest

from shoptrail.condition import Condition, Hop, InvalidCondition, parse_flow_hops


def test_missing_null_empty_and_zero_values_are_unset():
    text = (
        '{"startDate": "", "endDate": null, "startAge": 0, "city": ",", "unknown": [1]}'
    )
    assert Condition.from_json(text) == Condition()


def test_lists_are_split_but_not_trimmed():
    condition = Condition.from_json('{"keywords": "tea, mug,,", "gender": "F"}')
    assert condition.session_filters == {"gender": ("F",), "keywords": ("tea", " mug")}


def test_age_bound_is_clamped_to_int64_max():
    assert Condition.from_json(f'{{"startAge": {10**30}}}').start_age == 2**63 - 1


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "null",
        "[]",
        '{"a": ',
        '{"a": NaN}',
        '{"startAge": "3"}',
        '{"endAge": 3.0}',
        '{"endAge": true}',
    ]
    + ['{"startDate": 20240101}', '{"keywords": ["tea"]}', "[" * 100_000],
    ids=lambda text: str(text)[:24],
)
def test_rejects_invalid_conditions(text):
    with pytest.raises(InvalidCondition):
        Condition.from_json(text)


def test_unpaired_surrogate_becomes_replacement_character():
    assert Condition.from_json(r'{"keywords": "\ud83c,\ud83c\udf31"}').keywords == (
        "\ufffd",
        "🌱",
    )


def test_duplicate_hop_keeps_first_position():
    assert parse_flow_hops([1, 2, 1, 2, 3, 3]) == (
        Hop(1, 1, 2),
        Hop(2, 2, 1),
        Hop(4, 2, 3),
        Hop(5, 3, 3),
    )


def test_page_ids_must_be_canonical_int64_strings():
    assert parse_flow_hops(f"1,2, 3,4,05,6,7,,8,{2**63}".split(",")) == (
        Hop(1, 1, 2),
        Hop(6, 6, 7),
    )

import pytest

from hashpulse.llm.commands import COMMANDS, main
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents

# The email address and password are fake test data.
TEXTS = ["Mail a@b.cd, password=hunter22", "same", "SAME"]


@pytest.mark.parametrize(
    "command, expected",
    [
        ("distinct_documents", [TEXTS[0], "SAME"]),
        ("redacted_documents", ["Mail [EMAIL], [ASSIGN]", "same", "SAME"]),
    ],
)
def test_command_writes_output(spark, tmp_path, command, expected):
    make_documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    main([command, str(tmp_path), f"{tmp_path}/result"], spark)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result").select("text"), zip(expected)
    )


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(command.__name__ in help_text for command in COMMANDS)

from tests.llm.corpus import make_documents, generate_text
from tillscope.cli import run_command
from tillscope.llm.jobs import COMMANDS
from tillscope.llm.queries import tokenizer_file


def test_commands_chain_end_to_end(spark, tmp_path):
    def run_cli(*args) -> None:
        run_command("corpus", "", COMMANDS, [*map(str, args), "--show", "0"])

    bodies = [f"{generate_text(n, 100)}{n}" for n in (1, 2)]
    footer = generate_text(3, 60)
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    input_path, weights_path, model_path = (
        str(tmp_path / name) for name in ("raw", "weights", "model")
    )
    make_documents(
        spark,
        [(n, bodies[n % 2] + footer, "aa", "web") for n in range(3)],
        partitions=1,
    ).write.parquet(input_path)
    spark.createDataFrame([("web", 1.0)], "source string, weight double").write.parquet(
        weights_path
    )
    for command, *options in [
        ["drop-copies", tmp_path / "index", "first"],
        ["drop-near-copies"],
        ["remove-repeats"],
        ["languages"],
        ["quality", "--trusted", tmp_path / "raw"],
        ["secrets"],
        ["mix", weights_path, "--share", 2],
        ["count-tokens", tokenizer, tmp_path / "cache"],
        ["encode", tokenizer],
        ["decode", tokenizer],
    ]:
        run_cli(command, input_path, tmp_path / command, *options)
        input_path = str(tmp_path / command)
    actual = (
        spark.read.parquet(input_path)
        .select("doc_id", "decoded", "lang_pred", "kept", "secrets")
        .collect()
    )
    assert sorted(actual) == [(n, bodies[n], "aa", True, []) for n in (0, 0, 1, 1)]

    run_cli("train-model", input_path, model_path, "--order", 2)
    run_cli("score", input_path, tmp_path / "scores", model_path)
    assert (
        spark.read.parquet(str(tmp_path / "scores"))
        .filter("score > base_score")
        .count()
        == 4
    )

import tracemalloc

from downrange.sources.csv_text import _read_records


def test_reads_records_without_copying_the_text():
    text = f'1,"{"x" * 200}\r\ny"\n' * 5000
    tracemalloc.start()
    try:
        n_correct = sum(
            record == ["1", "x" * 200 + "\r\ny"] for record in _read_records(text)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_correct == 5000 and peak_bytes < len(text) / 4

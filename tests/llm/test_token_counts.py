import os

import numpy as np
import pytest

from lakestrata.llm.token_counts import count_tokens


@pytest.mark.parametrize("cuts", [[], [3], [0, 1, 2, 2, 9], list(range(0, 40, 2))])
@pytest.mark.parametrize("closed", [True, False])
def test_documents_run_over_any_number_of_files(spark, workdir, cuts, closed):
    lengths = [4, 0, 0, 11, 1, 9, 2]
    ids = np.concatenate([[5] * n + [7] for n in lengths]).astype("<u2")
    ids = ids if closed else ids[:-1]
    for i, part in enumerate(np.split(ids, cuts)):
        with open(os.path.join(workdir, f"{i:03}.bin"), "wb") as out:
            out.write(part.tobytes())
    rows = sorted(count_tokens(spark, workdir, 7).collect())
    assert [r.n_tokens for r in rows] == lengths and [r.document for r in rows] == list(range(7))
    assert [r["first"] for r in rows] == [sum(lengths[:i]) + i for i in range(7)]
    assert [r.closed for r in rows] == [True] * 6 + [closed]

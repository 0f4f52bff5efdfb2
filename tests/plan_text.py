"""The formatted physical plan of a DataFrame as text."""

import contextlib
import io


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()

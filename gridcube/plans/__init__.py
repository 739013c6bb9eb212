"""Ready-to-run jobs over an archive folder.

Each function takes a session and the folder holding the archive tables and
returns a DataFrame; some also write published tables under the session's
checkpoint folder.  They fix the parameters of the archive's standard reports
and compose the operators of :mod:`gridcube.operators`.
"""

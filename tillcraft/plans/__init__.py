"""Jobs: each reads the retail tables under a root folder and composes operators.

Every job takes ``(spark, root)`` and returns a DataFrame; jobs whose work
includes writing tables write them under a fresh run folder inside the
shared output base (see :mod:`tillcraft.session`).
"""

"""Runnable jobs: each function takes a session and the folder of raw
Parquet tables (``<root>/<table>.parquet``) and returns its result table.
Jobs that land tables write below a fresh folder from ``reefer.session.run_dir``.
"""

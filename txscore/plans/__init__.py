"""Named jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is the folder holding the Parquet tables (``tx_messages``,
``sender_log``, ``card_tx``, ``card_csv``, ``scaler_params``,
``forest_trees``, ``ae_layers``). Jobs only declare plans; nothing is
collected to the driver except small parameters noted in each job.
"""

"""Table operators: DataFrame-to-DataFrame transformations.

Most take ``by``, the grouping columns that identify a dataset, so one job can process any number of datasets. None of
them assumes that a dataset fits in a single task.
"""

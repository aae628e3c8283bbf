"""Jobs that chain the operators: training sets, models, evaluation, reports."""

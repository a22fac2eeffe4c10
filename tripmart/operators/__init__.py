"""Generic DataFrame operators: joins with size checks, validity rules, numbering,
event gaps and sessions, graph ranking, and physical layouts."""

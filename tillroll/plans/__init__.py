"""Jobs: the restartable month-end close and jobs over a folder of input tables."""

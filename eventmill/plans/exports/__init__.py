"""Jobs that write, overwrite, deliver and combine the CSV feature exports."""

"""Where lines, labels and edits come from and where reports go."""

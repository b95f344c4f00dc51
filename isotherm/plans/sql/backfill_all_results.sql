-- include all_figures

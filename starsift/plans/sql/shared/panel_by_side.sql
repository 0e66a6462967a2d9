-- The labelled panel of the history and, separately, of the recent reviews.
WITH panel_reviews AS {all_reviews}
SELECT * FROM {labelled_panel}

"""DuckDB SQL equivalent of the movie version history."""

_TRACKED_COLUMNS = """color, director_name, duration, actor_2_name, genres, actor_1_name, movie_title, actor_3_name,
    facenumber_in_poster, plot_keywords, movie_link, language, country, content_rating, budget, title_year,
    imdb_score, aspect_ratio"""

MOVIE_VERSION_HISTORY = f"""
    WITH counted AS (
        SELECT *, row({_TRACKED_COLUMNS}) AS state FROM movie_feed WHERE movie_link IS NOT NULL AND scraped_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY movie_link, scraped_at ORDER BY record_id DESC) = 1
    ), openings AS (
        SELECT *, row_number() OVER in_order AS reading_no, count(*) OVER (PARTITION BY movie_link) AS total
        FROM counted WINDOW in_order AS (PARTITION BY movie_link ORDER BY scraped_at)
        QUALIFY state IS DISTINCT FROM lag(state) OVER in_order
    )
    SELECT record_id, row_number() OVER by_start AS version_no, scraped_at AS valid_from,
           lead(scraped_at) OVER by_start AS valid_to,
           coalesce(lead(reading_no) OVER by_start, total + 1) - reading_no AS readings, {_TRACKED_COLUMNS}
    FROM openings WINDOW by_start AS (PARTITION BY movie_link ORDER BY scraped_at)"""

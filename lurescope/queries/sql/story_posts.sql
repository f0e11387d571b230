SELECT * FROM cleaned_posts JOIN narrative_signatures USING (post_id)

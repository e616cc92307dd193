SELECT pipeline_tag, display_name, description, is_generative FROM task_categories

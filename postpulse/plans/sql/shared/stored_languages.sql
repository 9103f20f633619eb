SELECT make_timestamp(epoch_us(created)) AS created, language FROM languages

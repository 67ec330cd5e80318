"""Given names by gender and script, and words that tell whether one of them is meant."""

#: A name is replaced by one of its own group; no name is in two groups.
GIVEN_NAMES = tuple(tuple(group.split()) for group in (
    """
    Alice Anna Clara Emma Helen Julia Laura Maria Nina Sarah Abigail Ada Adaeze Adela Adele Adriana Agata Agnes
    Agnieszka Aicha Aiko Aileen Aisha Alejandra Aleksandra Alessandra Alessia Alexandra Alexis Alicia Alina Aline
    Alison Allison Alma Amalia Amanda Amara Amelia Amina Amy Ana Anastasia Andrea Angela Angelica Angelina Anita
    Anja Anjali Ann Anne Annette Annika Antonia Antoinette Anya Ariana Arlene Astrid Audrey Aurora Ayesha Ayumi
    Barbara Beata Beatrice Beatriz Bella Bernadette Bernice Bertha Bettina Betty Beverly Bianca Birgit Birgitta
    Bonnie Brenda Bridget Brigitte Britta Brittany Brooke Camila Camille Candice Carla Carmen Carol Carole Caroline
    Carolyn Carrie Cassandra Catalina Catherine Cathy Cecilia Celeste Celia Céline Chantal Charlene Chiara Chiyo
    Chloe Chloé Christa Christiane Christina Christine Cindy Claire Claudia Colette Colleen Connie Constance Cora
    Corinne Cristina Cynthia Dagmar Daniela Danielle Daphne Darlene Debbie Deborah Debra Deepika Delphine Denise
    Diana Diane Dolores Dominika Donna Dora Doris Dorota Dorothy Edith Edna Eileen Ekaterina Elaine Eleanor Elena
    Eleni Elif Elisa Elisabeth Élise Eliza Elizabeth Ella Ellen Elodie Elsa Elsie Elvira Emily Emilia Emine Erica
    Erika Erin Esmeralda Esperanza Estelle Esther Ethel Eugenia Eva Evelyn Ewa Fatima Fatma Federica Fernanda Fiona
    Flora Francesca Françoise Frances Francine Frida Gabriela Gabriella Gabrielle Gail Geneviève Georgina Geraldine
    Gertrude Gianna Gillian Gina Giovanna Gisela Gisele Giulia Gladys Gloria Greta Gudrun Guadalupe Gwendolyn Hana
    Hanna Hannah Harriet Hatice Heather Heidi Heike Helena Helene Hélène Helga Henrietta Hilda Hildegard Hiroko Ida
    Ilse Imani Ines Inés Inga Ingrid Irena Irene Irina Irma Isabel Isabella Isabelle Ivana Jacqueline Jana Jane
    Janet Janice Janine Jasmin Jeanette Jeanne Jennifer Jenny Jessica Jill Joan Joana Joanna Joanne Johanna Josefina
    Josephine Joyce Juana Juanita Judith Judy Julie Juliet Juliette June Justine Justyna Karen Karin Karina Karla
    Katarina Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathy Katie Katja Katrin Kavita Kayla Keiko
    Kimberly Kirsten Klara Krystyna Kristen Kristin Kristina Lakshmi Larissa Lauren Leah Leila Lena Leonie Leticia
    Lidia Liliana Lillian Linda Lisa Liselotte Livia Lois Lorena Loretta Lorraine Louisa Louise Lucia Lucía Lucie
    Lucille Lucy Ludmila Luisa Luise Lydia Lynn Mabel Madeleine Madison Magda Magdalena Małgorzata Manon Manuela
    Marcia Margaret Margarita Margherita Margot Marguerite Mariam Mariana Marianne Marie Marilyn Marina Marion
    Marissa Marjorie Marlene Marta Martha Martina Mary Maryam Mathilde Matilda Maureen Maxine Megan Meera Melanie
    Melinda Melissa Mercedes Meredith Meryem Michele Michelle Michiko Mildred Mina Miranda Miriam Misaki Molly
    Monica Monika Monique Muriel Myrtle Nadia Nadine Nancy Naomi Natalia Natalie Nathalie Natasha Nicole Nicoletta
    Ngozi Nora Noriko Odile Olga Olivia Ottilie Paige Pamela Paola Patrícia Patricia Patrizia Paula Paulina Pauline
    Peggy Penelope Petra Philippa Phoebe Phyllis Pilar Priscilla Priya Rachel Raquel Rebecca Regina Renata Renate
    Renée Rhonda Rita Roberta Rocío Rosa Rosalie Rosalind Rosario Rosemary Roxanne Ruth Sabina Sabine Sabrina Sakura
    Sally Samantha Sandra Sara Selma Shannon Sharon Sheila Shirley Siobhan Sigrid Silke Silvia Simone Sofia Sofía
    Sonia Sonja Sophia Sophie Stacy Stefania Stella Stephanie Sunita Susan Susana Susanna Susanne Suzanne Svetlana
    Sylvia Sylvie Tamara Tamika Tanya Tara Tatiana Teresa Thérèse Theresa Tiffany Tina Tomoko Tracy Trudy Ursula Ute
    Valentina Valeria Valerie Vanessa Vera Veronica Véronique Victoria Viktoria Violetta Virginie Vivian Viviane
    Wanda Wendy Wilhelmina Wilma Winifred Ximena Yasmin Yesenia Yoko Yolanda Yuki Yvette Yvonne Zainab Zeynep Zoe
    Zoé Zofia Zuzana April Autumn Carolina Charlotte Chelsea Crystal Dawn Eve Faith Florence Georgia Grace Hazel
    Hope Iris Ivy Jade Jasmine Jewel Joy Lily May Olive Paris Pearl Penny Rose Ruby Sue Summer Sydney Viola Violet
    Virginia
    """,
    """
    Adam Carl Daniel David Frank John Martin Paul Peter Thomas Aaron Abdul Abdullah Abel Abraham Adolfo Adrian
    Adrien Ahmad Ahmed Ahmet Akira Alain Alan Albert Alberto Alec Alejandro Aleksander Alessandro Alexander
    Alexandre Alexei Alfonso Alfred Alfredo Ali Allan Allen Alvin Amadou Amir Amit Anders André Andreas Andreea
    Andres Andrés Andrew Andrzej Andy Angelo Anil Anthony Antoine Anton Antonio António Antony Ari Armando Arnaud
    Arnold Arthur Arturo Arun Asif Aurélien Axel Barry Bartosz Bastian Baptiste Ben Benedikt Benjamin Benoît Bernard
    Bernd Bernhard Bert Björn Bob Boris Brad Bradley Brandon Brendan Brent Brett Brian Bruce Bruno Bryan Byron
    Calvin Cameron Carlo Carlos Carsten Cedric Cédric César Chad Charles Charlie Chester Chinedu Christoph
    Christophe Christopher Claude Claudio Clarence Clemens Clément Clifford Clyde Colin Connor Conrad Cornelius
    Craig Curtis Cyril Dale Damian Damien Dan Danny Dariusz Darius Darrell Darren Dave Deepak Dennis Derek Derrick
    Detlef Diego Dieter Dietrich Dimitri Dirk Dmitry Dominic Dominik Dominique Don Donald Douglas Duncan Dwayne
    Dwight Dylan Earl Eduardo Edgar Edmund Eduard Edward Edwin Elias Elijah Emil Emilio Emmanuel Emre Enrico Enrique
    Eric Erich Erik Ernest Ernesto Ernst Esteban Ethan Étienne Eugene Evan Fabian Fabien Fabio Fabrice Farhan Felipe
    Felix Fernando Fernand Filip Finn Florian Floyd Francesco Francis Francisco François Franz Fred Frédéric
    Frederick Friedrich Fritz Gabriel Gareth Gary Gaston Gavin Geoffrey Georg George Georges Georgios Gerald Gérard
    Gerard Gerhard Gert Giacomo Gianluca Gilbert Gilles Giorgio Giovanni Giuseppe Glen Glenn Gordon Graham Greg
    Gregor Gregory Grégoire Grzegorz Guido Guillaume Guillermo Günter Günther Gustav Gustavo Guy Hamza Hans Harald
    Harold Harry Harvey Hassan Hector Héctor Heiko Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert Herman
    Hermann Hiroshi Horst Howard Hubert Hugh Hugo Humberto Hussein Ian Ibrahim Ignacio Igor Ingo Isaac Ismail Ivan
    Ivo Jack Jacek Jackson Jacob Jacques Jaime Jake Jakob Jakub James Jamal Jan Jared Jason Javier Jay Jeff Jeffrey
    Jens Jeremy Jérôme Jerome Jerry Jesse Jesús Jim Jimmy Joachim João Joaquín Jochen Joe Joel Johan Johann Johannes
    Johnny Jon Jonas Jonathan Jorge Jörg José Jose Josef Joseph Joshua Juan Jules Julian Julien Julio Jürgen Justin
    Kai Karl Karsten Kazuo Keith Kelvin Ken Kenji Kenneth Kenta Kevin Khaled Klaus Konrad Konstantin Kofi Krzysztof
    Kurt Kwame Kyle Lars Larry Laurent Lawrence Leif Leo Leon Léon Leonard Leonardo Leroy Leslie Lester Lewis Liam
    Lionel Lloyd Lorenzo Lothar Louis Loïc Luc Luca Lucas Ludwig Luigi Luis Luís Lukas Łukasz Luke Maciej Magnus
    Mahmoud Malcolm Manfred Manuel Marc Marcel Marcin Marco Marcos Marcus Marek Mario Marius Marko Markus Marshall
    Marvin Massimo Mateo Mateusz Mathias Mathieu Mats Matteo Matthew Matthias Matthieu Maurice Mauricio Max Maxime
    Maximilian Mehmet Melvin Michael Michał Michel Miguel Mikael Mike Mikhail Milan Miloš Milton Mitchell Mohamed
    Mohammad Mohammed Mohan Morris Muhammad Murat Mustafa Nathan Nathaniel Neil Nelson Nicholas Nick Nicolas Niels
    Nigel Nikhil Nikolai Nikolaus Nikos Nils Noah Noel Norbert Norman Oleg Oleksandr Oliver Olivier Omar Oscar Óscar
    Oskar Osman Otto Owen Pablo Paolo Pascal Patrice Patrick Pavel Paweł Pedro Per Percy Philip Philipp Philippe
    Phillip Pierre Pietro Piotr Rafael Raphael Raj Rajesh Rahul Ralf Ralph Ramón Ramon Randall Randy Raúl Ravi
    Raymond Reginald Reinhard Rémi René Ricardo Riccardo Richard Rick Roberto Robert Robin Rodney Rodrigo Roger
    Roland Rolf Roman Ronald Ronnie Ross Roy Rubén Rudolf Rudolph Rupert Russell Ryan Salvador Salvatore Sam Samir
    Samuel Sandro Sanjay Santiago Satoshi Scott Sean Sebastian Sébastien Serge Sergei Sergey Sergio Seth Shane Shaun
    Shawn Siegfried Sigmund Simon Søren Spencer Stanisław Stanley Stefan Stefano Stéphane Stephan Stephen Steve
    Steven Stuart Sven Sylvain Takashi Takeshi Tariq Ted Terence Terrence Terry Theodor Theodore Thibault Thierry
    Thorsten Tiago Tim Timothy Tobias Todd Tom Tomás Tomasz Tommy Toni Tony Torsten Travis Trevor Tristan Troy Tyler
    Tyrone Ulrich Umar Uwe Valentin Vicente Vijay Viktor Vincent Vincenzo Vikram Vladimir Volker Waldemar Walter
    Warren Wayne Werner Wesley Wilfried Wilhelm Willem William Willie Winston Wojciech Wolfgang Xavier Yannick
    Yiannis Yusuf Yves Zachary Zbigniew Angel Art Ash Austin Bill Chase Christian Clay Dallas Dean Dick Grant Gene
    Hunter Israel Jordan Lance Mark Mason Miles Pat Pierce Ray Rich Rob Sky Victor Wade Will
    """,
    """
    Анна Вера Елена Ирина Мария Нина Ольга Александра Алина Алла Анастасия Ангелина Валентина Валерия Варвара
    Виктория Галина Дарья Диана Евгения Екатерина Елизавета Жанна Зинаида Зоя Инна Карина Кира Кристина Ксения
    Лариса Лидия Любовь Людмила Маргарита Марина Надежда Наталия Наталья Оксана Полина Раиса Регина Светлана София
    Софья Тамара Татьяна Ульяна Юлия Яна
    """,
    """
    Антон Борис Иван Олег Павел Пётр Юрий Александр Алексей Анатолий Андрей Аркадий Артём Артур Богдан Вадим
    Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис
    Дмитрий Евгений Егор Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Михаил Никита Николай Петр Роман
    Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Эдуард Ярослав
    """,
    """
    Alex Ariel Ashley Bailey Blake Casey Chris Dana Dakota Drew Emerson Finley Harper Hayden Jamie Jean Jessie Jo
    Jody Kelly Kerry Kim Kris Lee Lindsay Logan Morgan Nicky Nikita Quinn Reese Riley Rowan Sacha Sasha Sidney
    Skyler Stevie Taylor Wei Xin Yu Ming Hui Min Ji Hyun Minh Linh
    """,
))
#: Given names that are also words or places: before COMMON words they are not names.
ALSO_WORDS = frozenset("""
    Angel April Art Ash Austin Autumn Bill Carolina Charlotte Chase Chelsea Christian Clay Crystal Dallas Dawn Dean
    Dick Eve Faith Florence Gene Georgia Grace Grant Hazel Hope Hunter Iris Israel Ivy Jade Jasmine Jewel Jordan Joy
    June Lance Lily Mark Mason May Miles Olive Paris Pat Pearl Penny Pierce Ray Rich Rob Rose Ruby Sky Sue Summer
    Sydney Victor Viola Violet Virginia Wade Will
    """.split())
COMMON = tuple("""
    A About After All Also An And Are As At Avenue Be Beach Before Bridge But By Can Castle Church City Club College
    County Day Did Do Does Each Every For From Garden Gardens Had Has Have He Her High His Hotel House How I If In
    Is It Its Lake Law Me Monday More Most Museum My No North Not Now Of On One Or Our Park President Price River
    Road Saturday School She South State Station Street Sunday Than That The Their Then There These They This Those
    Thursday To Tuesday University Was Wednesday We Were What When Where Which Who Why With You Your Friday
    """.split())
#: What stands before a name, with or without a full stop.
TITLES = tuple("""
    Mr Mrs Ms Mx Miss Dr Prof Professor Doctor Sir Madam Herr Frau Monsieur Madame Mme Mlle Señor Señora Sra Signor Signora
    господин госпожа доктор профессор Господин Госпожа Доктор Профессор
    """.split())
